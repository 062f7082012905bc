-- uses: mortality_summary, population_by_age
SELECT p.CLAVE_ENT, p.ANO, p.SEXO, p.RANGO_EDAD, CAST(coalesce(d.MUERTES, 0) AS BIGINT) AS MUERTES,
       p.POBLACION_TOTAL AS POBLACION,
       CASE WHEN p.POBLACION_TOTAL <> 0 THEN CAST(coalesce(d.MUERTES, 0) AS DOUBLE) * 100000 / p.POBLACION_TOTAL END AS TASA
FROM population_by_age p
LEFT JOIN (SELECT ENT_RESID, ANIO_OCUR, SEXO, RANGO_EDAD, sum(TOTAL_MUERTES) AS MUERTES FROM mortality_summary GROUP BY ALL) d
  ON d.ENT_RESID = p.CLAVE_ENT AND d.ANIO_OCUR = p.ANO AND d.SEXO = p.SEXO AND d.RANGO_EDAD = p.RANGO_EDAD
WHERE p.CLAVE_ENT BETWEEN 1 AND 32 AND p.ANO BETWEEN 2015 AND 2024 AND p.SEXO IN ('HOMBRES', 'MUJERES')

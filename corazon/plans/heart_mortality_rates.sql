-- uses: mortality_summary, population_total
SELECT d.ENT_RESID, d.ANIO_OCUR, d.SEXO, d.MUERTES, p.POB_TOTAL AS POBLACION,
       CASE WHEN p.POB_TOTAL <> 0 THEN CAST(d.MUERTES AS DOUBLE) * 100000 / p.POB_TOTAL END AS TASA
FROM (SELECT ENT_RESID, ANIO_OCUR, SEXO, CAST(sum(TOTAL_MUERTES) AS BIGINT) AS MUERTES FROM mortality_summary
      WHERE ENT_RESID BETWEEN 1 AND 32 AND SEXO IN ('HOMBRES', 'MUJERES') GROUP BY ALL) d
LEFT JOIN population_total p ON p.CLAVE_ENT = d.ENT_RESID AND p.ANO = d.ANIO_OCUR AND p.SEXO = d.SEXO

-- uses: population_total
SELECT c.CLAVE_ENT, c.ANO, c.POBLACION, p.POBLACION AS PREVIO,
       CASE WHEN p.POBLACION <> 0 THEN CAST(c.POBLACION AS DOUBLE) / p.POBLACION - 1 END AS CRECIMIENTO
FROM (SELECT CLAVE_ENT, ANO, CAST(sum(POB_TOTAL) AS BIGINT) AS POBLACION FROM population_total
      WHERE CLAVE_ENT BETWEEN 1 AND 32 AND SEXO IN ('HOMBRES', 'MUJERES') GROUP BY ALL) c
LEFT JOIN (SELECT CLAVE_ENT, ANO, CAST(sum(POB_TOTAL) AS BIGINT) AS POBLACION FROM population_total
           WHERE CLAVE_ENT BETWEEN 1 AND 32 AND SEXO IN ('HOMBRES', 'MUJERES') GROUP BY ALL) p
  ON p.CLAVE_ENT = c.CLAVE_ENT AND p.ANO = c.ANO - 1

-- uses: population_by_age
SELECT ANO, RANGO_EDAD, HOMBRES, MUJERES,
       CASE WHEN HOMBRES + MUJERES <> 0 THEN CAST(HOMBRES AS DOUBLE) / (HOMBRES + MUJERES) END AS PROPORCION_HOMBRES
FROM (SELECT ANO, RANGO_EDAD,
             CAST(coalesce(sum(POBLACION_TOTAL) FILTER (WHERE SEXO = 'HOMBRES'), 0) AS BIGINT) AS HOMBRES,
             CAST(coalesce(sum(POBLACION_TOTAL) FILTER (WHERE SEXO = 'MUJERES'), 0) AS BIGINT) AS MUJERES
      FROM population_by_age WHERE CLAVE_ENT BETWEEN 1 AND 32 GROUP BY ANO, RANGO_EDAD) t

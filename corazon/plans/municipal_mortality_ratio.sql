-- Heart-disease deaths per municipality against those expected from the rates of all municipalities.
-- uses: population_unpivot
WITH people AS (
  SELECT CLAVE_ENT AS ENTIDAD, CAST(CLAVE % 1000 AS INTEGER) AS MUNICIPIO, SEXO, RANGO_EDAD, sum(coalesce(POBLACION, 0)) AS people
  FROM population_unpivot WHERE CLAVE_ENT BETWEEN 1 AND 32 AND ANO BETWEEN 2015 AND 2024 AND SEXO IN ('HOMBRES', 'MUJERES')
  GROUP BY ALL
),
dead AS (
  SELECT ENT_RESID AS ENTIDAD, MUN_RESID AS MUNICIPIO, CASE SEXO WHEN 1 THEN 'HOMBRES' ELSE 'MUJERES' END AS SEXO,
    CASE WHEN EDAD >= 4085 THEN '85+' WHEN EDAD < 4005 THEN '0-4'
      ELSE (5 * ((EDAD - 4000) // 5)) || '-' || (5 * ((EDAD - 4000) // 5) + 4) END AS RANGO_EDAD
  FROM defunciones
  WHERE starts_with(CAUSA_DEF, 'I') AND ANIO_OCUR BETWEEN 2015 AND 2024 AND SEXO IN (1, 2) AND EDAD BETWEEN 1000 AND 4120
    AND TIPO_DEFUN IS NOT NULL AND DIA_OCURR NOT IN (99, 999, 9999) AND MES_OCURR NOT IN (99, 999, 9999)
    AND DIA_NACIM NOT IN (99, 999, 9999) AND MES_NACIM NOT IN (99, 999, 9999) AND ANIO_NACIM NOT IN (99, 999, 9999)
    AND (ENT_RESID, MUN_RESID) IN (SELECT (ENTIDAD, MUNICIPIO) FROM people)
),
counted AS (SELECT ENTIDAD, MUNICIPIO, count(*) AS MUERTES FROM dead GROUP BY ALL),
dead_by_group AS (SELECT SEXO, RANGO_EDAD, count(*) AS n FROM dead GROUP BY ALL),
rates AS (
  SELECT SEXO, RANGO_EDAD, coalesce(any_value(n), 0) / nullif(sum(people), 0) AS rate
  FROM people LEFT JOIN dead_by_group USING (SEXO, RANGO_EDAD) GROUP BY ALL
),
expected AS (
  SELECT ENTIDAD, MUNICIPIO, CAST(sum(people * coalesce(rate, 0)) AS DOUBLE) AS ESPERADAS
  FROM people JOIN rates USING (SEXO, RANGO_EDAD) GROUP BY ALL
)
SELECT ENTIDAD, MUNICIPIO, coalesce(MUERTES, 0) AS MUERTES, ESPERADAS, coalesce(MUERTES, 0) / nullif(ESPERADAS, 0) AS RAZON
FROM expected LEFT JOIN counted USING (ENTIDAD, MUNICIPIO)

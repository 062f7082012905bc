-- Life expectancy at birth with and without heart-disease deaths, from one life table per year and sex.
WITH RECURSIVE grid AS (
  SELECT CAST(y AS INTEGER) AS ANIO, s AS SEXO, CAST(a AS INTEGER) AS age
  FROM range(2015, 2025) t(y), (VALUES ('HOMBRES'), ('MUJERES')) u(s), range(0, 86) v(a)
),
dead AS (
  SELECT ANIO_OCUR AS ANIO, CASE SEXO WHEN 1 THEN 'HOMBRES' ELSE 'MUJERES' END AS SEXO,
    CASE WHEN EDAD BETWEEN 4000 AND 4120 THEN least(EDAD - 4000, 85) ELSE 0 END AS age,
    count(*) AS deaths, count(*) FILTER (NOT coalesce(starts_with(CAUSA_DEF, 'I'), false)) AS other
  FROM defunciones
  WHERE ENT_RESID BETWEEN 1 AND 32 AND SEXO IN (1, 2) AND ANIO_OCUR BETWEEN 2015 AND 2024 AND EDAD BETWEEN 1000 AND 4120
  GROUP BY ALL
),
people AS (
  SELECT ANO AS ANIO, SEXO, least(EDAD, 85) AS age, sum(POBLACION) AS people
  FROM poblacion_edad WHERE CLAVE_ENT BETWEEN 1 AND 32 AND SEXO IN ('HOMBRES', 'MUJERES') GROUP BY ALL
),
rates AS (
  SELECT ANIO, SEXO, age, kind, CASE WHEN people > 0 THEN CAST(coalesce(CASE kind WHEN 'all' THEN deaths ELSE other END, 0) AS DOUBLE) / people END AS m
  FROM grid LEFT JOIN people USING (ANIO, SEXO, age) LEFT JOIN dead USING (ANIO, SEXO, age), (VALUES ('all'), ('other')) k(kind)
),
life AS (
  SELECT ANIO, SEXO, kind, 0 AS age, CAST(1 AS DOUBLE) AS alive, CAST(0 AS DOUBLE) AS years FROM rates WHERE age = 0
  UNION ALL
  SELECT l.ANIO, l.SEXO, l.kind, l.age + 1, l.alive * (1 - least(m / (1 + m / 2), 1)),
    l.years + l.alive * (2 - least(m / (1 + m / 2), 1)) / 2
  FROM life l JOIN rates r ON r.ANIO = l.ANIO AND r.SEXO = l.SEXO AND r.kind = l.kind AND r.age = l.age
  WHERE l.age < 85 AND m IS NOT NULL
),
expectancy AS (
  SELECT r.ANIO, r.SEXO, r.kind, CASE WHEN r.m > 0 THEN l.years + l.alive / r.m END AS e
  FROM rates r LEFT JOIN life l ON l.ANIO = r.ANIO AND l.SEXO = r.SEXO AND l.kind = r.kind AND l.age = 85 WHERE r.age = 85
)
SELECT a.ANIO, a.SEXO, a.e AS ESPERANZA, o.e AS ESPERANZA_SIN, o.e - a.e AS GANANCIA
FROM expectancy a JOIN expectancy o ON o.ANIO = a.ANIO AND o.SEXO = a.SEXO AND a.kind = 'all' AND o.kind = 'other'

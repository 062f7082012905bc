-- uses: age_specific_mortality_rates
-- Deaths with each of the three factors of 2015 (0) or 2024 (1), then the mean effect over the six orders of change.
WITH known AS (SELECT * FROM age_specific_mortality_rates WHERE ANO IN (2015, 2024) AND POBLACION > 0),
totals AS (SELECT CLAVE_ENT, ANO, sum(POBLACION) AS P, sum(MUERTES) AS D FROM known GROUP BY ALL),
per_head AS (
  SELECT s.CLAVE_ENT, s.ANO AS structure, r.ANO AS risk, sum(s.POBLACION / t.P * r.MUERTES / r.POBLACION) AS e
  FROM known s JOIN totals t ON t.CLAVE_ENT = s.CLAVE_ENT AND t.ANO = s.ANO
  JOIN known r ON r.CLAVE_ENT = s.CLAVE_ENT AND r.SEXO = s.SEXO AND r.RANGO_EDAD = s.RANGO_EDAD GROUP BY ALL
),
f AS (
  SELECT a.CLAVE_ENT, a.D AS d0, b.D AS d1,
    a.P * e00.e AS f000, a.P * e01.e AS f001, a.P * e10.e AS f010, a.P * e11.e AS f011,
    b.P * e00.e AS f100, b.P * e01.e AS f101, b.P * e10.e AS f110, b.P * e11.e AS f111
  FROM totals a JOIN totals b ON b.CLAVE_ENT = a.CLAVE_ENT AND a.ANO = 2015 AND b.ANO = 2024
  JOIN per_head e00 ON e00.CLAVE_ENT = a.CLAVE_ENT AND e00.structure = 2015 AND e00.risk = 2015
  JOIN per_head e01 ON e01.CLAVE_ENT = a.CLAVE_ENT AND e01.structure = 2015 AND e01.risk = 2024
  JOIN per_head e10 ON e10.CLAVE_ENT = a.CLAVE_ENT AND e10.structure = 2024 AND e10.risk = 2015
  JOIN per_head e11 ON e11.CLAVE_ENT = a.CLAVE_ENT AND e11.structure = 2024 AND e11.risk = 2024
)
SELECT CLAVE_ENT, CAST(d0 AS BIGINT), CAST(d1 AS BIGINT),
  ((f100 - f000) * 2 + (f110 - f010) + (f101 - f001) + (f111 - f011) * 2) / 6 AS CRECIMIENTO,
  ((f010 - f000) * 2 + (f110 - f100) + (f011 - f001) + (f111 - f101) * 2) / 6 AS ENVEJECIMIENTO,
  ((f001 - f000) * 2 + (f101 - f100) + (f011 - f010) + (f111 - f110) * 2) / 6 AS RIESGO
FROM f

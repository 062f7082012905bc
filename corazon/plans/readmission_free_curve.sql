-- uses: care_episodes
-- The Kaplan-Meier estimate: every return is set against the episodes still followed on that day.
WITH timed AS (
  SELECT *, lead(INICIO) OVER (PARTITION BY PACIENTE ORDER BY INICIO) AS following, (SELECT max(INICIO) FROM care_episodes) AS last
  FROM care_episodes
),
followed AS (
  SELECT ENTIDAD, CAST(coalesce(following, last) - FIN AS INTEGER) AS T, following IS NOT NULL AS back
  FROM timed WHERE CORAZON AND NOT DEFUNCION AND FIN <= last
),
days AS (
  SELECT r.ENTIDAD, r.T AS DIA, r.n AS d, (SELECT count(*) FROM followed f WHERE f.ENTIDAD IS NOT DISTINCT FROM r.ENTIDAD AND f.T >= r.T) AS n
  FROM (SELECT ENTIDAD, T, count(*) AS n FROM followed WHERE back GROUP BY ALL) r
),
curve AS (
  SELECT *, product(1 - d / n) OVER so_far AS free, sum(CASE WHEN n > d THEN d / (n * (n - d)) END) OVER so_far AS spread
  FROM days WINDOW so_far AS (PARTITION BY ENTIDAD ORDER BY DIA)
)
SELECT ENTIDAD, DIA, n AS EN_RIESGO, d AS REINGRESOS, free AS SIN_REINGRESO, CASE WHEN free > 0 THEN free * sqrt(spread) END AS ERROR_ESTANDAR FROM curve

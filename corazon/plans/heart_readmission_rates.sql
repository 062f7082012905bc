-- uses: care_episodes
SELECT ENTIDAD, CAST(year(FIN) AS INTEGER) AS ANIO, count(*) AS EPISODIOS, count(*) FILTER (back) AS REINGRESOS,
  count(*) FILTER (back) / count(*) AS PROPORCION
FROM (
  SELECT *, EXISTS (SELECT 1 FROM care_episodes n WHERE n.PACIENTE = e.PACIENTE AND n.INICIO > e.FIN AND n.INICIO <= e.FIN + 30) AS back
  FROM care_episodes e
  WHERE CORAZON AND NOT DEFUNCION AND FIN + 30 <= (SELECT max(INICIO) FROM care_episodes)
) GROUP BY ALL

-- uses: discharge_summary, population_total
SELECT e.ID_ESTADO, e.ANIO_ANALISIS, e.EGRESOS, p.POBLACION,
       CASE WHEN p.POBLACION <> 0 THEN CAST(e.EGRESOS AS DOUBLE) * 100000 / p.POBLACION END AS TASA
FROM (SELECT ID_ESTADO, ANIO_ANALISIS, CAST(sum(TOTAL_EGRESOS) AS BIGINT) AS EGRESOS FROM discharge_summary GROUP BY ALL) e
LEFT JOIN (SELECT CLAVE_ENT, ANO, CAST(sum(POB_TOTAL) AS BIGINT) AS POBLACION FROM population_total
           WHERE SEXO IN ('HOMBRES', 'MUJERES') GROUP BY ALL) p
  ON p.CLAVE_ENT = e.ID_ESTADO AND p.ANO = e.ANIO_ANALISIS

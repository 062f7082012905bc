-- uses: discharge_typed
-- Counted day by day over every stay.
SELECT ENTIDAD, DIA, CAST(count(*) FILTER (DIA = INGRE) AS BIGINT) AS INGRESOS,
  CAST(count(*) FILTER (DIA = EGRESO) AS BIGINT) AS ALTAS, CAST(count(*) FILTER (DIA < EGRESO) AS BIGINT) AS OCUPADAS
FROM (
  SELECT ENTIDAD_INT AS ENTIDAD, INGRE_FECHA AS INGRE, EGRESO_FECHA AS EGRESO,
    CAST(unnest(generate_series(INGRE_FECHA::TIMESTAMP, EGRESO_FECHA::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS DIA
  FROM discharge_typed t
  WHERE starts_with(AFECPRIN, 'I') AND ENTIDAD_INT BETWEEN 1 AND 32 AND EDAD_INT IS NOT NULL AND INGRE_FECHA <= EGRESO_FECHA
    AND FECHA_CORTE = (SELECT max(FECHA_CORTE) FROM egresos n WHERE n.FUENTE = t.FUENTE)
) GROUP BY ENTIDAD, DIA

-- uses: discharge_typed, discharge_latest_snapshot
SELECT FUENTE, DESFASE, count(*) AS EGRESOS FROM (
  SELECT t.FUENTE, CAST(year(t.EGRESO_FECHA) AS INTEGER) - TRY_CAST(regexp_extract(t.FUENTE, 'egresos_([0-9]+)', 1) AS INTEGER) AS DESFASE
  FROM discharge_typed t
  SEMI JOIN (SELECT DISTINCT FUENTE, FECHA_CORTE FROM discharge_latest_snapshot) l
    ON l.FUENTE = t.FUENTE AND l.FECHA_CORTE = t.FECHA_CORTE
  WHERE t.EGRESO_FECHA IS NOT NULL) d
GROUP BY ALL

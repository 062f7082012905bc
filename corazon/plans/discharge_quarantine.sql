-- uses: discharge_typed, discharge_latest_snapshot
SELECT * FROM (
  SELECT t.FUENTE, t.FECHA_CORTE, t.ID, t.EGRESO, t.ENTIDAD,
    CASE WHEN ENTIDAD_INT IS NULL THEN 'ENTIDAD_NULA' WHEN EDAD_INT IS NULL THEN 'EDAD_NULA'
         WHEN EGRESO_FECHA IS NULL THEN 'EGRESO_INVALIDO' WHEN INGRE_FECHA IS NULL THEN 'INGRE_INVALIDO'
         WHEN ENTIDAD_INT NOT BETWEEN 1 AND 32 THEN 'ENTIDAD_FUERA' END AS MOTIVO
  FROM discharge_typed t
  SEMI JOIN (SELECT DISTINCT FUENTE, FECHA_CORTE FROM discharge_latest_snapshot) l
    ON l.FUENTE = t.FUENTE AND l.FECHA_CORTE = t.FECHA_CORTE
  WHERE starts_with(t.AFECPRIN, 'I')) q
WHERE MOTIVO IS NOT NULL

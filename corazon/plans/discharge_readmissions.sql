-- uses: discharge_typed
SELECT FUENTE, ID, previo AS EGRESO_PREVIO, INGRE_FECHA AS INGRE, EGRESO_FECHA AS EGRESO, CAST(INGRE_FECHA - previo AS INTEGER) AS DIAS
FROM (
  SELECT *, max(EGRESO_FECHA) OVER (PARTITION BY FUENTE, ID ORDER BY INGRE_FECHA, EGRESO_FECHA ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previo
  FROM discharge_typed t
  WHERE INGRE_FECHA IS NOT NULL AND EGRESO_FECHA IS NOT NULL
    AND FECHA_CORTE = (SELECT max(FECHA_CORTE) FROM egresos n WHERE n.FUENTE = t.FUENTE)
) WHERE INGRE_FECHA - previo <= 30

-- uses: discharge_typed
SELECT FUENTE, FECHA_CORTE, ID, INGRE_FECHA, EGRESO_FECHA, CAST(year(EGRESO_FECHA) AS INTEGER) AS ANIO
FROM discharge_typed

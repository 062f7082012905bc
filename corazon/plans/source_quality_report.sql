-- uses: discharge_typed
SELECT FUENTE, FECHA_CORTE, count(*) AS FILAS,
       count(*) FILTER (WHERE starts_with(AFECPRIN, 'I')) AS FILAS_I,
       count(*) FILTER (WHERE EGRESO_FECHA IS NULL) AS EGRESO_INVALIDO,
       count(*) FILTER (WHERE ENTIDAD_INT IS NULL OR ENTIDAD_INT NOT BETWEEN 1 AND 32) AS ENTIDAD_INVALIDA,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM egresos e WHERE e.FUENTE = t.FUENTE AND e.FECHA_CORTE = t.FECHA_CORTE)) AS REPETIDAS,
       count(*) FILTER (WHERE starts_with(AFECPRIN, 'I') AND ENTIDAD_INT BETWEEN 1 AND 32 AND EDAD_INT IS NOT NULL
                          AND EGRESO_FECHA IS NOT NULL AND INGRE_FECHA IS NOT NULL) AS ACEPTADAS
FROM discharge_typed t GROUP BY FUENTE, FECHA_CORTE

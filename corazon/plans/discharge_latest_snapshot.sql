-- Landed discharge rows of the newest snapshot of each source.
SELECT e.*
FROM egresos e
JOIN (SELECT FUENTE, max(FECHA_CORTE) AS FECHA_CORTE FROM egresos GROUP BY FUENTE) newest
  ON e.FUENTE = newest.FUENTE AND e.FECHA_CORTE = newest.FECHA_CORTE

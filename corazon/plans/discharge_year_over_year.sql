-- uses: discharge_detail
SELECT c.ENTIDAD, c.ANIO, c.EGRESOS, p.EGRESOS AS PREVIO,
       CAST(c.EGRESOS - p.EGRESOS AS DOUBLE) / p.EGRESOS AS CAMBIO
FROM (SELECT ENTIDAD, ANIO, count(*) AS EGRESOS FROM discharge_detail GROUP BY ALL) c
LEFT JOIN (SELECT ENTIDAD, ANIO, count(*) AS EGRESOS FROM discharge_detail GROUP BY ALL) p
  ON p.ENTIDAD = c.ENTIDAD AND p.ANIO = c.ANIO - 1

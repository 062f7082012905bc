-- uses: discharge_detail
SELECT ENTIDAD, ANIO, count(*) AS EGRESOS, count(*) FILTER (WHERE MOTIVO_EGRESO = 'DEFUNCIÓN') AS DEFUNCIONES,
       CAST(count(*) FILTER (WHERE MOTIVO_EGRESO = 'DEFUNCIÓN') AS DOUBLE) / count(*) AS PROPORCION
FROM discharge_detail GROUP BY ENTIDAD, ANIO

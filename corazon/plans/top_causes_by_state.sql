-- uses: discharge_detail
SELECT ENTIDAD, ANIO, AFECPRIN, EGRESOS, RANGO, DESCRIPCION_CAUSA
FROM (SELECT ENTIDAD, ANIO, AFECPRIN, count(*) AS EGRESOS, max(DESCRIPCION_CAUSA) AS DESCRIPCION_CAUSA,
             CAST(rank() OVER (PARTITION BY ENTIDAD, ANIO ORDER BY count(*) DESC) AS INTEGER) AS RANGO
      FROM discharge_detail GROUP BY ENTIDAD, ANIO, AFECPRIN) t
WHERE RANGO <= 5

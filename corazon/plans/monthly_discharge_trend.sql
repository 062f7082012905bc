-- uses: discharge_detail
SELECT ANIO, MES, EGRESOS, CAST(sum(EGRESOS) OVER (PARTITION BY ANIO ORDER BY MES) AS BIGINT) AS ACUMULADO
FROM (SELECT ANIO, CAST(month(EGRESO) AS INTEGER) AS MES, count(*) AS EGRESOS FROM discharge_detail GROUP BY ALL) t

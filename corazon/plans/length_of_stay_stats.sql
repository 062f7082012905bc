-- uses: discharge_detail
SELECT ENTIDAD, ANIO, count(*) AS EGRESOS, count(DIAS_ESTA) AS CON_DIAS, avg(DIAS_ESTA) AS PROMEDIO,
       min(DIAS_ESTA) AS MINIMO, max(DIAS_ESTA) AS MAXIMO, CAST(quantile_disc(DIAS_ESTA, 0.5) AS INTEGER) AS MEDIANA
FROM discharge_detail GROUP BY ENTIDAD, ANIO

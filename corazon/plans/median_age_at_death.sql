-- uses: mortality_detail
SELECT ENT_RESID, ANIO_OCUR, count(*) AS MUERTES, CAST(quantile_disc(EDAD, 0.5) AS INTEGER) AS MEDIANA,
       avg(EDAD) AS PROMEDIO
FROM mortality_detail WHERE EDAD IS NOT NULL GROUP BY ENT_RESID, ANIO_OCUR

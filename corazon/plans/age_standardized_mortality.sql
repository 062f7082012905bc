-- uses: age_specific_mortality_rates
SELECT r.CLAVE_ENT, r.ANO, r.SEXO, CAST(sum(r.MUERTES) AS BIGINT) AS MUERTES,
       CASE WHEN max(w.PESO) IS NOT NULL THEN sum(coalesce(w.PESO * r.TASA, 0.0)) END AS TASA_ESTANDAR
FROM age_specific_mortality_rates r
LEFT JOIN (SELECT RANGO_EDAD, CAST(sum(POBLACION) AS DOUBLE) / sum(sum(POBLACION)) OVER () AS PESO
           FROM age_specific_mortality_rates WHERE ANO = 2020 GROUP BY RANGO_EDAD) w ON w.RANGO_EDAD = r.RANGO_EDAD
GROUP BY r.CLAVE_ENT, r.ANO, r.SEXO

-- Projected population per state, year and sex, with the state name.
SELECT p.CLAVE_ENT, ent.DESCRIP AS NOMBRE_ENTIDADES, p.ANO, p.SEXO, CAST(p.POB_TOTAL AS BIGINT) AS POB_TOTAL
FROM (SELECT CLAVE_ENT, ANO, SEXO, sum(POB_TOTAL) AS POB_TOTAL FROM poblacion WHERE CLAVE_ENT <= 32 GROUP BY ALL) p
LEFT JOIN cat_entidades ent ON ent.EDO = p.CLAVE_ENT

-- uses: mortality_detail
SELECT CAST(2 - grouping(ENT_RESID) - grouping(CATEGORIA) AS INTEGER) AS NIVEL, ENT_RESID, CATEGORIA, count(*) AS MUERTES
FROM (SELECT ENT_RESID, substr(CAUSA_DEF, 1, 3) AS CATEGORIA FROM mortality_detail) t
GROUP BY ROLLUP (ENT_RESID, CATEGORIA)

-- uses: mortality_detail, discharge_detail
SELECT coalesce(d.CATEGORIA, e.CATEGORIA) AS CATEGORIA, coalesce(d.ANIO, e.ANIO) AS ANIO,
       coalesce(d.MUERTES, 0) AS MUERTES, coalesce(e.EGRESOS, 0) AS EGRESOS,
       CASE WHEN coalesce(e.EGRESOS, 0) <> 0 THEN CAST(coalesce(d.MUERTES, 0) AS DOUBLE) / e.EGRESOS END AS RAZON
FROM (SELECT substr(CAUSA_DEF, 1, 3) AS CATEGORIA, ANIO_OCUR AS ANIO, count(*) AS MUERTES FROM mortality_detail GROUP BY ALL) d
FULL JOIN (SELECT substr(AFECPRIN, 1, 3) AS CATEGORIA, ANIO, count(*) AS EGRESOS FROM discharge_detail GROUP BY ALL) e
  ON d.CATEGORIA = e.CATEGORIA AND d.ANIO = e.ANIO

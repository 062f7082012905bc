-- uses: mortality_detail, discharge_detail
SELECT * FROM (
  SELECT coalesce(h.ENTIDAD, r.ENTIDAD) AS ENTIDAD, coalesce(h.ANIO, r.ANIO) AS ANIO,
         coalesce(h.EN_HOSPITAL, 0) AS EN_HOSPITAL, coalesce(r.REGISTRADAS, 0) AS REGISTRADAS,
         CASE WHEN coalesce(r.REGISTRADAS, 0) <> 0 THEN CAST(coalesce(h.EN_HOSPITAL, 0) AS DOUBLE) / r.REGISTRADAS END AS PROPORCION
  FROM (SELECT ENTIDAD, ANIO, count(*) AS EN_HOSPITAL FROM discharge_detail WHERE MOTIVO_EGRESO = 'DEFUNCIÓN' GROUP BY ALL) h
  FULL JOIN (SELECT ENT_RESID AS ENTIDAD, ANIO_OCUR AS ANIO, count(*) AS REGISTRADAS FROM mortality_detail GROUP BY ALL) r
    ON h.ENTIDAD = r.ENTIDAD AND h.ANIO = r.ANIO) t
WHERE ENTIDAD BETWEEN 1 AND 32

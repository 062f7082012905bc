-- What the newest download of each source changed against the one before, per field.
WITH pairs AS (
  SELECT * FROM (
    SELECT FUENTE, FECHA_CORTE, row_number() OVER (PARTITION BY FUENTE ORDER BY FECHA_CORTE DESC) AS rk
    FROM (SELECT DISTINCT FUENTE, FECHA_CORTE FROM egresos) d) r
  WHERE rk <= 2
),
compared AS (
  SELECT FUENTE, max(FECHA_CORTE) FILTER (WHERE rk = 2) AS FECHA_ANTERIOR,
         max(FECHA_CORTE) FILTER (WHERE rk = 1) AS FECHA_NUEVA
  FROM pairs GROUP BY FUENTE HAVING max(FECHA_CORTE) FILTER (WHERE rk = 2) IS NOT NULL
),
best AS (
  SELECT * FROM (
    SELECT e.*, p.rk, row_number() OVER (PARTITION BY e.FUENTE, e.ID, p.rk ORDER BY INGRE DESC NULLS LAST, EGRESO DESC NULLS LAST, DIAS_ESTA DESC NULLS LAST, CVEEDAD DESC NULLS LAST, EDAD DESC NULLS LAST, NACIOEN DESC NULLS LAST, SEXO DESC NULLS LAST, ENTIDAD DESC NULLS LAST, MOTEGRE DESC NULLS LAST, AFECPRIN DESC NULLS LAST, VEZ DESC NULLS LAST, MES_ESTADISTICO DESC NULLS LAST) AS rn
    FROM egresos e JOIN pairs p ON p.FUENTE = e.FUENTE AND p.FECHA_CORTE = e.FECHA_CORTE) t
  WHERE rn = 1
),
j AS (
  SELECT coalesce(n.FUENTE, o.FUENTE) AS FUENTE, n.ID AS n_id, o.ID AS o_id,
         n.INGRE AS n_INGRE, o.INGRE AS o_INGRE,
         n.EGRESO AS n_EGRESO, o.EGRESO AS o_EGRESO,
         n.DIAS_ESTA AS n_DIAS_ESTA, o.DIAS_ESTA AS o_DIAS_ESTA,
         n.CVEEDAD AS n_CVEEDAD, o.CVEEDAD AS o_CVEEDAD,
         n.EDAD AS n_EDAD, o.EDAD AS o_EDAD,
         n.NACIOEN AS n_NACIOEN, o.NACIOEN AS o_NACIOEN,
         n.SEXO AS n_SEXO, o.SEXO AS o_SEXO,
         n.ENTIDAD AS n_ENTIDAD, o.ENTIDAD AS o_ENTIDAD,
         n.MOTEGRE AS n_MOTEGRE, o.MOTEGRE AS o_MOTEGRE,
         n.AFECPRIN AS n_AFECPRIN, o.AFECPRIN AS o_AFECPRIN,
         n.VEZ AS n_VEZ, o.VEZ AS o_VEZ,
         n.MES_ESTADISTICO AS n_MES_ESTADISTICO, o.MES_ESTADISTICO AS o_MES_ESTADISTICO
  FROM (SELECT * FROM best WHERE rk = 1) n
  FULL JOIN (SELECT * FROM best WHERE rk = 2) o ON n.FUENTE = o.FUENTE AND n.ID = o.ID
),
flags AS (
  SELECT FUENTE, 'ALTAS' AS CAMPO FROM j WHERE o_id IS NULL
  UNION ALL SELECT FUENTE, 'BAJAS' FROM j WHERE n_id IS NULL
  UNION ALL SELECT FUENTE, 'INGRE' FROM j WHERE n_id IS NOT NULL AND o_id IS NOT NULL AND n_INGRE IS DISTINCT FROM o_INGRE
  UNION ALL SELECT FUENTE, 'EGRESO' FROM j WHERE n_id IS NOT NULL AND o_id IS NOT NULL AND n_EGRESO IS DISTINCT FROM o_EGRESO
  UNION ALL SELECT FUENTE, 'DIAS_ESTA' FROM j WHERE n_id IS NOT NULL AND o_id IS NOT NULL AND n_DIAS_ESTA IS DISTINCT FROM o_DIAS_ESTA
  UNION ALL SELECT FUENTE, 'CVEEDAD' FROM j WHERE n_id IS NOT NULL AND o_id IS NOT NULL AND n_CVEEDAD IS DISTINCT FROM o_CVEEDAD
  UNION ALL SELECT FUENTE, 'EDAD' FROM j WHERE n_id IS NOT NULL AND o_id IS NOT NULL AND n_EDAD IS DISTINCT FROM o_EDAD
  UNION ALL SELECT FUENTE, 'NACIOEN' FROM j WHERE n_id IS NOT NULL AND o_id IS NOT NULL AND n_NACIOEN IS DISTINCT FROM o_NACIOEN
  UNION ALL SELECT FUENTE, 'SEXO' FROM j WHERE n_id IS NOT NULL AND o_id IS NOT NULL AND n_SEXO IS DISTINCT FROM o_SEXO
  UNION ALL SELECT FUENTE, 'ENTIDAD' FROM j WHERE n_id IS NOT NULL AND o_id IS NOT NULL AND n_ENTIDAD IS DISTINCT FROM o_ENTIDAD
  UNION ALL SELECT FUENTE, 'MOTEGRE' FROM j WHERE n_id IS NOT NULL AND o_id IS NOT NULL AND n_MOTEGRE IS DISTINCT FROM o_MOTEGRE
  UNION ALL SELECT FUENTE, 'AFECPRIN' FROM j WHERE n_id IS NOT NULL AND o_id IS NOT NULL AND n_AFECPRIN IS DISTINCT FROM o_AFECPRIN
  UNION ALL SELECT FUENTE, 'VEZ' FROM j WHERE n_id IS NOT NULL AND o_id IS NOT NULL AND n_VEZ IS DISTINCT FROM o_VEZ
  UNION ALL SELECT FUENTE, 'MES_ESTADISTICO' FROM j WHERE n_id IS NOT NULL AND o_id IS NOT NULL AND n_MES_ESTADISTICO IS DISTINCT FROM o_MES_ESTADISTICO
)
SELECT f.FUENTE, c.FECHA_ANTERIOR, c.FECHA_NUEVA, f.CAMPO, count(*) AS CAMBIOS
FROM flags f JOIN compared c ON c.FUENTE = f.FUENTE
GROUP BY f.FUENTE, c.FECHA_ANTERIOR, c.FECHA_NUEVA, f.CAMPO

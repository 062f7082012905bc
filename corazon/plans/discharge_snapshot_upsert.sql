-- One row per source and record id: its row from the newest snapshot holding it, the greatest by
-- the field values (NULL lowest) when that snapshot holds several.
SELECT ID, FUENTE, FECHA_CORTE, INGRE, EGRESO, DIAS_ESTA, CVEEDAD, EDAD, NACIOEN, SEXO, ENTIDAD, MOTEGRE, AFECPRIN,
       VEZ, MES_ESTADISTICO
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY FUENTE, ID
    ORDER BY FECHA_CORTE DESC, INGRE DESC NULLS LAST, EGRESO DESC NULLS LAST, DIAS_ESTA DESC NULLS LAST,
             CVEEDAD DESC NULLS LAST, EDAD DESC NULLS LAST, NACIOEN DESC NULLS LAST, SEXO DESC NULLS LAST,
             ENTIDAD DESC NULLS LAST, MOTEGRE DESC NULLS LAST, AFECPRIN DESC NULLS LAST, VEZ DESC NULLS LAST,
             MES_ESTADISTICO DESC NULLS LAST) AS rn
  FROM egresos) t
WHERE rn = 1

-- Projected population per state, year, sex and five-year age band, bands summed before reshaping.
WITH sums AS (
  SELECT CLAVE_ENT, ANO, SEXO,
         sum(POB_00_04) AS "0-4", sum(POB_05_09) AS "5-9", sum(POB_010_014) AS "10-14", sum(POB_015_019) AS "15-19",
         sum(POB_20_24) AS "20-24", sum(POB_25_29) AS "25-29", sum(POB_30_34) AS "30-34", sum(POB_35_39) AS "35-39",
         sum(POB_40_44) AS "40-44", sum(POB_45_49) AS "45-49", sum(POB_50_54) AS "50-54", sum(POB_55_59) AS "55-59",
         sum(POB_60_64) AS "60-64", sum(POB_65_69) AS "65-69", sum(POB_70_74) AS "70-74", sum(POB_75_79) AS "75-79",
         sum(POB_80_84) AS "80-84", sum(POB_85_MM) AS "85+"
  FROM poblacion WHERE CLAVE_ENT <= 32 GROUP BY ALL
)
SELECT s.CLAVE_ENT, ent.DESCRIP AS NOMBRE_ENTIDADES, s.ANO, s.SEXO, s.RANGO_EDAD,
       CAST(s.POBLACION_TOTAL AS BIGINT) AS POBLACION_TOTAL
FROM sums UNPIVOT INCLUDE NULLS (POBLACION_TOTAL FOR RANGO_EDAD IN (
       "0-4", "5-9", "10-14", "15-19", "20-24", "25-29", "30-34", "35-39", "40-44",
       "45-49", "50-54", "55-59", "60-64", "65-69", "70-74", "75-79", "80-84", "85+")) s
LEFT JOIN cat_entidades ent ON ent.EDO = s.CLAVE_ENT

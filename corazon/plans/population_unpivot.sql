-- Every wide population row as eighteen band rows, NULL values kept.
SELECT CLAVE, CLAVE_ENT, ANO, SEXO, RANGO_EDAD, CAST(POBLACION AS BIGINT) AS POBLACION
FROM (SELECT CLAVE, CLAVE_ENT, ANO, SEXO,
             POB_00_04 AS "0-4", POB_05_09 AS "5-9", POB_010_014 AS "10-14", POB_015_019 AS "15-19",
             POB_20_24 AS "20-24", POB_25_29 AS "25-29", POB_30_34 AS "30-34", POB_35_39 AS "35-39",
             POB_40_44 AS "40-44", POB_45_49 AS "45-49", POB_50_54 AS "50-54", POB_55_59 AS "55-59",
             POB_60_64 AS "60-64", POB_65_69 AS "65-69", POB_70_74 AS "70-74", POB_75_79 AS "75-79",
             POB_80_84 AS "80-84", POB_85_MM AS "85+" FROM poblacion) w
UNPIVOT INCLUDE NULLS (POBLACION FOR RANGO_EDAD IN (
  "0-4", "5-9", "10-14", "15-19", "20-24", "25-29", "30-34", "35-39", "40-44",
  "45-49", "50-54", "55-59", "60-64", "65-69", "70-74", "75-79", "80-84", "85+"))

-- Population rows with a NULL band or a total that differs from the sum of the bands.
SELECT CLAVE, ANO, SEXO, POB_TOTAL, SUMA_BANDAS, BANDAS_NULAS, POB_TOTAL - SUMA_BANDAS AS DIFERENCIA FROM (
  SELECT CLAVE, ANO, SEXO, POB_TOTAL,
    CAST(coalesce(POB_00_04, 0) + coalesce(POB_05_09, 0) + coalesce(POB_010_014, 0) + coalesce(POB_015_019, 0)
       + coalesce(POB_20_24, 0) + coalesce(POB_25_29, 0) + coalesce(POB_30_34, 0) + coalesce(POB_35_39, 0)
       + coalesce(POB_40_44, 0) + coalesce(POB_45_49, 0) + coalesce(POB_50_54, 0) + coalesce(POB_55_59, 0)
       + coalesce(POB_60_64, 0) + coalesce(POB_65_69, 0) + coalesce(POB_70_74, 0) + coalesce(POB_75_79, 0)
       + coalesce(POB_80_84, 0) + coalesce(POB_85_MM, 0) AS BIGINT) AS SUMA_BANDAS,
    CAST((POB_00_04 IS NULL)::INT + (POB_05_09 IS NULL)::INT + (POB_010_014 IS NULL)::INT + (POB_015_019 IS NULL)::INT
       + (POB_20_24 IS NULL)::INT + (POB_25_29 IS NULL)::INT + (POB_30_34 IS NULL)::INT + (POB_35_39 IS NULL)::INT
       + (POB_40_44 IS NULL)::INT + (POB_45_49 IS NULL)::INT + (POB_50_54 IS NULL)::INT + (POB_55_59 IS NULL)::INT
       + (POB_60_64 IS NULL)::INT + (POB_65_69 IS NULL)::INT + (POB_70_74 IS NULL)::INT + (POB_75_79 IS NULL)::INT
       + (POB_80_84 IS NULL)::INT + (POB_85_MM IS NULL)::INT AS INTEGER) AS BANDAS_NULAS
  FROM poblacion) t
WHERE BANDAS_NULAS > 0 OR POB_TOTAL IS DISTINCT FROM SUMA_BANDAS

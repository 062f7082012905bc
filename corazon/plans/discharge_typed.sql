-- Every landed discharge row with its dates parsed and numeric fields cast (raw text kept).
SELECT *,
  coalesce(
    CASE WHEN regexp_full_match(INGRE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(INGRE, '%Y-%m-%d %H:%M:%S') AS DATE) END,
    CASE WHEN regexp_full_match(INGRE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(INGRE, '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(INGRE, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(INGRE, '%d/%m/%Y %H:%M') AS DATE) END,
    CASE WHEN regexp_full_match(INGRE, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(INGRE, '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_full_match(INGRE, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(INGRE, '%m/%d/%Y %H:%M') AS DATE) END,
    CASE WHEN regexp_full_match(INGRE, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(INGRE, '%m/%d/%Y') AS DATE) END
  ) AS INGRE_FECHA,
  coalesce(
    CASE WHEN regexp_full_match(EGRESO, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(EGRESO, '%Y-%m-%d %H:%M:%S') AS DATE) END,
    CASE WHEN regexp_full_match(EGRESO, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(EGRESO, '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(EGRESO, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(EGRESO, '%d/%m/%Y %H:%M') AS DATE) END,
    CASE WHEN regexp_full_match(EGRESO, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(EGRESO, '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_full_match(EGRESO, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(EGRESO, '%m/%d/%Y %H:%M') AS DATE) END,
    CASE WHEN regexp_full_match(EGRESO, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(EGRESO, '%m/%d/%Y') AS DATE) END
  ) AS EGRESO_FECHA,
  CASE WHEN regexp_full_match(ID, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(ID, E' \t\n\r') AS INTEGER) END AS ID_INT,
  CASE WHEN regexp_full_match(DIAS_ESTA, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(DIAS_ESTA, E' \t\n\r') AS INTEGER) END AS DIAS_ESTA_INT,
  CASE WHEN regexp_full_match(CVEEDAD, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(CVEEDAD, E' \t\n\r') AS INTEGER) END AS CVEEDAD_INT,
  CASE WHEN regexp_full_match(EDAD, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(EDAD, E' \t\n\r') AS INTEGER) END AS EDAD_INT,
  CASE WHEN regexp_full_match(ENTIDAD, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(ENTIDAD, E' \t\n\r') AS INTEGER) END AS ENTIDAD_INT,
  CASE WHEN regexp_full_match(VEZ, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(VEZ, E' \t\n\r') AS INTEGER) END AS VEZ_INT,
  CASE WHEN regexp_full_match(MES_ESTADISTICO, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(MES_ESTADISTICO, E' \t\n\r') AS INTEGER) END AS MES_ESTADISTICO_INT,
  CASE WHEN regexp_full_match(SEXO, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(SEXO, E' \t\n\r') AS INTEGER) END AS SEXO_INT
FROM egresos

-- Labelled heart-disease discharge detail over the newest snapshot of each source.
WITH latest AS (
  SELECT e.*
  FROM egresos e
  JOIN (SELECT FUENTE, max(FECHA_CORTE) AS FECHA_CORTE FROM egresos GROUP BY FUENTE) newest
    ON e.FUENTE = newest.FUENTE AND e.FECHA_CORTE = newest.FECHA_CORTE
),
typed AS (
  SELECT
    CASE WHEN regexp_full_match(ID, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(ID, E' \t\n\r') AS INTEGER) END AS ID,
    coalesce(
      CASE WHEN regexp_full_match(INGRE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(INGRE, '%Y-%m-%d %H:%M:%S') AS DATE) END,
      CASE WHEN regexp_full_match(INGRE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(INGRE, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(INGRE, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(INGRE, '%d/%m/%Y %H:%M') AS DATE) END,
      CASE WHEN regexp_full_match(INGRE, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(INGRE, '%d/%m/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(INGRE, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(INGRE, '%m/%d/%Y %H:%M') AS DATE) END,
      CASE WHEN regexp_full_match(INGRE, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(INGRE, '%m/%d/%Y') AS DATE) END
    ) AS INGRE,
    coalesce(
      CASE WHEN regexp_full_match(EGRESO, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(EGRESO, '%Y-%m-%d %H:%M:%S') AS DATE) END,
      CASE WHEN regexp_full_match(EGRESO, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(EGRESO, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(EGRESO, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(EGRESO, '%d/%m/%Y %H:%M') AS DATE) END,
      CASE WHEN regexp_full_match(EGRESO, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(EGRESO, '%d/%m/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(EGRESO, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(EGRESO, '%m/%d/%Y %H:%M') AS DATE) END,
      CASE WHEN regexp_full_match(EGRESO, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(EGRESO, '%m/%d/%Y') AS DATE) END
    ) AS EGRESO,
    CASE WHEN regexp_full_match(DIAS_ESTA, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(DIAS_ESTA, E' \t\n\r') AS INTEGER) END AS DIAS_ESTA,
    CASE WHEN regexp_full_match(CVEEDAD, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(CVEEDAD, E' \t\n\r') AS INTEGER) END AS CVEEDAD,
    CASE WHEN regexp_full_match(EDAD, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(EDAD, E' \t\n\r') AS INTEGER) END AS EDAD,
    CASE WHEN regexp_full_match(ENTIDAD, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(ENTIDAD, E' \t\n\r') AS INTEGER) END AS ENTIDAD,
    CASE WHEN regexp_full_match(VEZ, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(VEZ, E' \t\n\r') AS INTEGER) END AS VEZ,
    CASE WHEN regexp_full_match(MES_ESTADISTICO, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(MES_ESTADISTICO, E' \t\n\r') AS INTEGER) END AS MES_ESTADISTICO,
    CASE WHEN regexp_full_match(NACIOEN, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(NACIOEN, E' \t\n\r') AS INTEGER) END AS NACIOEN_INT,
    CASE WHEN regexp_full_match(SEXO, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(SEXO, E' \t\n\r') AS INTEGER) END AS SEXO_INT,
    CASE WHEN regexp_full_match(MOTEGRE, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(MOTEGRE, E' \t\n\r') AS INTEGER) END AS MOTEGRE_INT,
    AFECPRIN
  FROM latest
  WHERE starts_with(AFECPRIN, 'I')
),
kept AS (
  SELECT *, CAST(year(EGRESO) AS INTEGER) AS ANIO, CASE WHEN CVEEDAD = 3 THEN EDAD ELSE 0 END AS EDAD_ANIOS
  FROM typed
  WHERE ENTIDAD IS NOT NULL AND EDAD IS NOT NULL AND EGRESO IS NOT NULL AND INGRE IS NOT NULL
    AND ENTIDAD BETWEEN 1 AND 32
)
SELECT
  k.ID, k.ENTIDAD, ent.DESCRIP AS NOMBRE_ENTIDAD, k.ANIO, mes.DESCRIP AS MES_EGRESO, k.INGRE, k.EGRESO,
  k.DIAS_ESTA, k.EDAD_ANIOS AS EDAD,
  CASE WHEN k.EDAD_ANIOS >= 85 THEN '85+' WHEN k.EDAD_ANIOS < 5 THEN '0-4'
       ELSE CAST(5 * (k.EDAD_ANIOS // 5) AS VARCHAR) || '-' || CAST(5 * (k.EDAD_ANIOS // 5) + 4 AS VARCHAR) END AS RANGO_EDAD,
  CASE sexo.DESCRIP WHEN 'HOMBRE' THEN 'HOMBRES' WHEN 'MUJER' THEN 'MUJERES' ELSE 'DESCONOCIDO' END AS SEXO,
  sino.DESCRIP AS NACIO_EN_HOSPITAL, mot.DESCRIP AS MOTIVO_EGRESO, vez.DESCRIP AS VEZ_EGRESO,
  k.AFECPRIN, cie.NOMBRE AS DESCRIPCION_CAUSA
FROM kept k
LEFT JOIN cat_cie10 cie ON cie.CLAVE = k.AFECPRIN
LEFT JOIN (SELECT * FROM cat_codigos WHERE CATALOGO = 'SINO') sino ON sino.CLAVE = k.NACIOEN_INT
LEFT JOIN (SELECT * FROM cat_codigos WHERE CATALOGO = 'SEXO') sexo ON sexo.CLAVE = k.SEXO_INT
LEFT JOIN cat_entidades ent ON ent.EDO = k.ENTIDAD
LEFT JOIN (SELECT * FROM cat_codigos WHERE CATALOGO = 'MOT_EGRESO') mot ON mot.CLAVE = k.MOTEGRE_INT
LEFT JOIN (SELECT * FROM cat_codigos WHERE CATALOGO = 'VEZ') vez ON vez.CLAVE = k.VEZ
LEFT JOIN (SELECT * FROM cat_codigos WHERE CATALOGO = 'MESES') mes ON mes.CLAVE = k.MES_ESTADISTICO

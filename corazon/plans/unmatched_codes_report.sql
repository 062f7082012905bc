-- uses: discharge_typed, discharge_latest_snapshot
WITH deaths AS (
  SELECT * FROM defunciones
  WHERE starts_with(CAUSA_DEF, 'I') AND ENT_RESID IS NOT NULL AND SEXO IS NOT NULL AND EDAD IS NOT NULL
    AND TIPO_DEFUN IS NOT NULL AND ENT_RESID <= 32
    AND DIA_OCURR IS NOT NULL AND DIA_OCURR NOT IN (99, 999, 9999) AND MES_OCURR IS NOT NULL AND MES_OCURR NOT IN (99, 999, 9999)
    AND ANIO_OCUR IS NOT NULL AND ANIO_OCUR NOT IN (99, 999, 9999) AND DIA_NACIM IS NOT NULL AND DIA_NACIM NOT IN (99, 999, 9999)
    AND MES_NACIM IS NOT NULL AND MES_NACIM NOT IN (99, 999, 9999) AND ANIO_NACIM IS NOT NULL AND ANIO_NACIM NOT IN (99, 999, 9999)
),
stays AS (
  SELECT t.*,
         CASE WHEN regexp_full_match(NACIOEN, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(NACIOEN, E' \t\n\r') AS INTEGER) END AS NACIOEN_INT,
         CASE WHEN regexp_full_match(MOTEGRE, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(MOTEGRE, E' \t\n\r') AS INTEGER) END AS MOTEGRE_INT
  FROM discharge_typed t
  SEMI JOIN (SELECT DISTINCT FUENTE, FECHA_CORTE FROM discharge_latest_snapshot) l
    ON l.FUENTE = t.FUENTE AND l.FECHA_CORTE = t.FECHA_CORTE
  WHERE starts_with(AFECPRIN, 'I') AND ENTIDAD_INT BETWEEN 1 AND 32 AND EDAD_INT IS NOT NULL
    AND EGRESO_FECHA IS NOT NULL AND INGRE_FECHA IS NOT NULL
),
codes AS (
  SELECT 'DEFUNCIONES' AS SUJETO, 'CAUSA_DEF' AS COLUMNA, CAUSA_DEF AS CODIGO,
         CAUSA_DEF NOT IN (SELECT CLAVE FROM cat_cie10) AS SIN_ENTRADA FROM deaths
  UNION ALL SELECT 'DEFUNCIONES', 'TIPO_DEFUN', CAST(TIPO_DEFUN AS VARCHAR),
         TIPO_DEFUN NOT IN (SELECT CLAVE FROM cat_codigos WHERE CATALOGO = 'TIPO_DEF') FROM deaths
  UNION ALL SELECT 'DEFUNCIONES', 'ENT_RESID', CAST(ENT_RESID AS VARCHAR),
         ENT_RESID NOT IN (SELECT EDO FROM cat_entidades) FROM deaths
  UNION ALL SELECT 'EGRESOS', 'AFECPRIN', AFECPRIN, AFECPRIN NOT IN (SELECT CLAVE FROM cat_cie10) FROM stays
  UNION ALL SELECT 'EGRESOS', 'NACIOEN', NACIOEN,
         NACIOEN_INT IS NULL OR NACIOEN_INT NOT IN (SELECT CLAVE FROM cat_codigos WHERE CATALOGO = 'SINO') FROM stays
  UNION ALL SELECT 'EGRESOS', 'SEXO', SEXO,
         SEXO_INT IS NULL OR SEXO_INT NOT IN (SELECT CLAVE FROM cat_codigos WHERE CATALOGO = 'SEXO') FROM stays
  UNION ALL SELECT 'EGRESOS', 'ENTIDAD', CAST(ENTIDAD_INT AS VARCHAR), ENTIDAD_INT NOT IN (SELECT EDO FROM cat_entidades) FROM stays
  UNION ALL SELECT 'EGRESOS', 'MOTEGRE', MOTEGRE,
         MOTEGRE_INT IS NULL OR MOTEGRE_INT NOT IN (SELECT CLAVE FROM cat_codigos WHERE CATALOGO = 'MOT_EGRESO') FROM stays
  UNION ALL SELECT 'EGRESOS', 'VEZ', CAST(VEZ_INT AS VARCHAR),
         VEZ_INT IS NULL OR VEZ_INT NOT IN (SELECT CLAVE FROM cat_codigos WHERE CATALOGO = 'VEZ') FROM stays
  UNION ALL SELECT 'EGRESOS', 'MES_ESTADISTICO', CAST(MES_ESTADISTICO_INT AS VARCHAR),
         MES_ESTADISTICO_INT IS NULL OR MES_ESTADISTICO_INT NOT IN (SELECT CLAVE FROM cat_codigos WHERE CATALOGO = 'MESES') FROM stays
)
SELECT SUJETO, COLUMNA, CODIGO, count(*) AS FILAS FROM codes WHERE SIN_ENTRADA GROUP BY ALL

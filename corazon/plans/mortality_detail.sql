-- Labelled heart-disease death detail with built dates and decoded ages.
WITH heart AS (
  SELECT ENT_RESID, CAUSA_DEF, SEXO, EDAD, TIPO_DEFUN, ANIO_REGIS,
         CASE WHEN DIA_OCURR IN (99, 999, 9999) THEN NULL ELSE DIA_OCURR END AS DIA_OCURR,
         CASE WHEN MES_OCURR IN (99, 999, 9999) THEN NULL ELSE MES_OCURR END AS MES_OCURR,
         CASE WHEN ANIO_OCUR IN (99, 999, 9999) THEN NULL ELSE ANIO_OCUR END AS ANIO_OCUR,
         CASE WHEN DIA_NACIM IN (99, 999, 9999) THEN NULL ELSE DIA_NACIM END AS DIA_NACIM,
         CASE WHEN MES_NACIM IN (99, 999, 9999) THEN NULL ELSE MES_NACIM END AS MES_NACIM,
         CASE WHEN ANIO_NACIM IN (99, 999, 9999) THEN NULL ELSE ANIO_NACIM END AS ANIO_NACIM
  FROM defunciones
  WHERE starts_with(CAUSA_DEF, 'I')
),
kept AS (
  SELECT * FROM heart
  WHERE ENT_RESID IS NOT NULL AND CAUSA_DEF IS NOT NULL AND SEXO IS NOT NULL AND EDAD IS NOT NULL
    AND TIPO_DEFUN IS NOT NULL AND DIA_OCURR IS NOT NULL AND MES_OCURR IS NOT NULL AND ANIO_OCUR IS NOT NULL
    AND DIA_NACIM IS NOT NULL AND MES_NACIM IS NOT NULL AND ANIO_NACIM IS NOT NULL AND ENT_RESID <= 32
)
SELECT
  k.ENT_RESID, ent.DESCRIP AS NOMBRE_ENTIDADES_RESIDENCIA, k.ANIO_OCUR,
  CASE WHEN k.ANIO_OCUR BETWEEN 1 AND 9999 THEN try(make_date(k.ANIO_OCUR, k.MES_OCURR, k.DIA_OCURR)) END AS FECHA_OCURR,
  CASE WHEN k.ANIO_NACIM BETWEEN 1 AND 9999 THEN try(make_date(k.ANIO_NACIM, k.MES_NACIM, k.DIA_NACIM)) END AS FECHA_NACIM,
  CASE k.SEXO WHEN 1 THEN 'HOMBRES' WHEN 2 THEN 'MUJERES' ELSE 'DESCONOCIDO' END AS SEXO,
  CASE WHEN k.EDAD BETWEEN 4000 AND 4120 THEN k.EDAD - 4000 WHEN k.EDAD BETWEEN 1000 AND 3999 THEN 0 END AS EDAD,
  k.CAUSA_DEF, cie.NOMBRE AS DESCRIPCION_CAUSA, k.TIPO_DEFUN, tipo.DESCRIP AS DESCRIPCION_TIPO_DEF
FROM kept k
LEFT JOIN cat_cie10 cie ON cie.CLAVE = k.CAUSA_DEF
LEFT JOIN (SELECT * FROM cat_codigos WHERE CATALOGO = 'TIPO_DEF') tipo ON tipo.CLAVE = k.TIPO_DEFUN
LEFT JOIN cat_entidades ent ON ent.EDO = k.ENT_RESID

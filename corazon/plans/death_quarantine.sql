-- Heart-disease deaths the detail drops, with the first rule each breaks.
SELECT * FROM (
  SELECT ENT_RESID, CAUSA_DEF, EDAD, ANIO_OCUR, ANIO_REGIS,
    CASE WHEN ENT_RESID IS NULL OR SEXO IS NULL OR EDAD IS NULL OR TIPO_DEFUN IS NULL THEN 'CAMPO_NULO'
         WHEN DIA_OCURR IS NULL OR DIA_OCURR IN (99, 999, 9999) OR MES_OCURR IS NULL OR MES_OCURR IN (99, 999, 9999)
           OR ANIO_OCUR IS NULL OR ANIO_OCUR IN (99, 999, 9999) OR DIA_NACIM IS NULL OR DIA_NACIM IN (99, 999, 9999)
           OR MES_NACIM IS NULL OR MES_NACIM IN (99, 999, 9999) OR ANIO_NACIM IS NULL OR ANIO_NACIM IN (99, 999, 9999)
           THEN 'FECHA_DESCONOCIDA'
         WHEN ENT_RESID > 32 THEN 'ENTIDAD_FUERA' END AS MOTIVO
  FROM defunciones WHERE starts_with(CAUSA_DEF, 'I')) t
WHERE MOTIVO IS NOT NULL

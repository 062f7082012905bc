-- Dates of death and birth from their parts; unknown (99, 999, 9999) or impossible parts give NULL.
SELECT ENT_RESID, CAUSA_DEF, ANIO_REGIS,
  CASE WHEN DIA_OCURR NOT IN (99, 999, 9999) AND MES_OCURR NOT IN (99, 999, 9999) AND ANIO_OCUR NOT IN (99, 999, 9999)
            AND ANIO_OCUR BETWEEN 1 AND 9999 THEN try(make_date(ANIO_OCUR, MES_OCURR, DIA_OCURR)) END AS FECHA_OCURR,
  CASE WHEN DIA_NACIM NOT IN (99, 999, 9999) AND MES_NACIM NOT IN (99, 999, 9999) AND ANIO_NACIM NOT IN (99, 999, 9999)
            AND ANIO_NACIM BETWEEN 1 AND 9999 THEN try(make_date(ANIO_NACIM, MES_NACIM, DIA_NACIM)) END AS FECHA_NACIM
FROM defunciones

-- Heart-disease deaths kept by the detail filters, per death year and registration year, with running totals.
SELECT ANIO_OCUR, ANIO_REGIS, REGISTRADAS,
       CAST(sum(REGISTRADAS) OVER (PARTITION BY ANIO_OCUR ORDER BY ANIO_REGIS) AS BIGINT) AS ACUMULADAS
FROM (SELECT ANIO_OCUR, ANIO_REGIS, count(*) AS REGISTRADAS
      FROM defunciones
      WHERE starts_with(CAUSA_DEF, 'I') AND ENT_RESID IS NOT NULL AND SEXO IS NOT NULL AND EDAD IS NOT NULL
        AND TIPO_DEFUN IS NOT NULL AND ENT_RESID <= 32
        AND DIA_OCURR IS NOT NULL AND DIA_OCURR NOT IN (99, 999, 9999)
        AND MES_OCURR IS NOT NULL AND MES_OCURR NOT IN (99, 999, 9999)
        AND ANIO_OCUR IS NOT NULL AND ANIO_OCUR NOT IN (99, 999, 9999)
        AND DIA_NACIM IS NOT NULL AND DIA_NACIM NOT IN (99, 999, 9999)
        AND MES_NACIM IS NOT NULL AND MES_NACIM NOT IN (99, 999, 9999)
        AND ANIO_NACIM IS NOT NULL AND ANIO_NACIM NOT IN (99, 999, 9999)
        AND ANIO_OCUR BETWEEN 2015 AND 2024
      GROUP BY ALL) t

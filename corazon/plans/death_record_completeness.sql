-- Per registration year and state, death records with unknown dates, age or sex.
SELECT ANIO_REGIS, ENT_RESID, count(*) AS FILAS,
       count(*) FILTER (WHERE f_ocurr) AS FECHA_OCURR_DESCONOCIDA,
       count(*) FILTER (WHERE f_nacim) AS FECHA_NACIM_DESCONOCIDA,
       count(*) FILTER (WHERE f_edad) AS EDAD_DESCONOCIDA,
       count(*) FILTER (WHERE f_sexo) AS SEXO_DESCONOCIDO,
       count(*) FILTER (WHERE NOT (f_ocurr OR f_nacim OR f_edad OR f_sexo)) AS COMPLETAS,
       CAST(count(*) FILTER (WHERE NOT (f_ocurr OR f_nacim OR f_edad OR f_sexo)) AS DOUBLE) / count(*) AS PROPORCION_COMPLETAS
FROM (
  SELECT ANIO_REGIS, ENT_RESID,
         (DIA_OCURR IS NULL OR DIA_OCURR IN (99, 999, 9999) OR MES_OCURR IS NULL OR MES_OCURR IN (99, 999, 9999) OR ANIO_OCUR IS NULL OR ANIO_OCUR IN (99, 999, 9999)) AS f_ocurr,
         (DIA_NACIM IS NULL OR DIA_NACIM IN (99, 999, 9999) OR MES_NACIM IS NULL OR MES_NACIM IN (99, 999, 9999) OR ANIO_NACIM IS NULL OR ANIO_NACIM IN (99, 999, 9999)) AS f_nacim,
         NOT coalesce(EDAD BETWEEN 4000 AND 4120 OR EDAD BETWEEN 1000 AND 3999, false) AS f_edad,
         NOT coalesce(SEXO IN (1, 2), false) AS f_sexo
  FROM defunciones) t
GROUP BY ANIO_REGIS, ENT_RESID

-- Years between death and registration per registration year, every cause.
SELECT ANIO_REGIS, REZAGO, DEFUNCIONES,
       CAST(DEFUNCIONES AS DOUBLE) / sum(DEFUNCIONES) OVER (PARTITION BY ANIO_REGIS) AS PROPORCION
FROM (SELECT ANIO_REGIS, ANIO_REGIS - ANIO_OCUR AS REZAGO, count(*) AS DEFUNCIONES
      FROM defunciones
      WHERE ANIO_OCUR IS NOT NULL AND ANIO_REGIS IS NOT NULL AND ANIO_OCUR <> 9999 AND ANIO_REGIS <> 9999
      GROUP BY ALL) t

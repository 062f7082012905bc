-- uses: mortality_summary
SELECT g.ENT_RESID, g.SEXO, g.ANIO_OCUR, CAST(coalesce(y.MUERTES, 0) AS BIGINT) AS MUERTES, g.BASE,
       coalesce(y.MUERTES, 0) - g.BASE AS EXCESO,
       CASE WHEN g.BASE <> 0 THEN coalesce(y.MUERTES, 0) / g.BASE END AS RAZON
FROM (SELECT b.ENT_RESID, b.SEXO, b.BASE, a.ANIO_OCUR
      FROM (SELECT ENT_RESID, SEXO,
                   CAST(coalesce(sum(TOTAL_MUERTES) FILTER (WHERE ANIO_OCUR BETWEEN 2015 AND 2019), 0) AS DOUBLE) / 5 AS BASE
            FROM mortality_summary WHERE ENT_RESID BETWEEN 1 AND 32 AND SEXO IN ('HOMBRES', 'MUJERES') GROUP BY ALL) b,
           (SELECT unnest(range(2020, 2025)) AS ANIO_OCUR) a) g
LEFT JOIN (SELECT ENT_RESID, SEXO, ANIO_OCUR, sum(TOTAL_MUERTES) AS MUERTES FROM mortality_summary GROUP BY ALL) y
  ON y.ENT_RESID = g.ENT_RESID AND y.SEXO = g.SEXO AND y.ANIO_OCUR = g.ANIO_OCUR

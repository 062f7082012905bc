-- Packed death ages decoded into years and bands.
SELECT ENT_RESID, ANIO_OCUR, EDAD AS EDAD_CODIGO, EDAD_ANIOS,
       CASE WHEN EDAD_ANIOS IS NULL THEN 'DESCONOCIDO' WHEN EDAD_ANIOS >= 85 THEN '85+' WHEN EDAD_ANIOS < 5 THEN '0-4'
            ELSE CAST(5 * (EDAD_ANIOS // 5) AS VARCHAR) || '-' || CAST(5 * (EDAD_ANIOS // 5) + 4 AS VARCHAR) END AS RANGO_EDAD
FROM (SELECT *, CASE WHEN EDAD BETWEEN 4000 AND 4120 THEN EDAD - 4000 WHEN EDAD BETWEEN 1000 AND 3999 THEN 0 END AS EDAD_ANIOS
      FROM defunciones) t

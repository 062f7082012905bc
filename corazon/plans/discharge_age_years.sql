-- uses: discharge_typed
SELECT FUENTE, FECHA_CORTE, ID, EDAD_ANIOS,
       CASE WHEN EDAD_ANIOS IS NULL THEN 'DESCONOCIDO' WHEN EDAD_ANIOS >= 85 THEN '85+' WHEN EDAD_ANIOS < 5 THEN '0-4'
            ELSE CAST(5 * (EDAD_ANIOS // 5) AS VARCHAR) || '-' || CAST(5 * (EDAD_ANIOS // 5) + 4 AS VARCHAR) END AS RANGO_EDAD
FROM (SELECT *, CASE WHEN EDAD_INT IS NULL THEN NULL WHEN CVEEDAD_INT = 3 THEN EDAD_INT ELSE 0 END AS EDAD_ANIOS
      FROM discharge_typed) t

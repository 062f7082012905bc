-- Each raw sex value of deaths and discharges with its harmonised label and row count.
SELECT 'DEFUNCIONES' AS SUJETO, CAST(SEXO AS VARCHAR) AS SEXO_CRUDO,
       CASE SEXO WHEN 1 THEN 'HOMBRES' WHEN 2 THEN 'MUJERES' ELSE 'DESCONOCIDO' END AS SEXO, count(*) AS FILAS
FROM defunciones GROUP BY ALL
UNION ALL
SELECT 'EGRESOS', v.SEXO, CASE c.DESCRIP WHEN 'HOMBRE' THEN 'HOMBRES' WHEN 'MUJER' THEN 'MUJERES' ELSE 'DESCONOCIDO' END, v.FILAS
FROM (SELECT SEXO, count(*) AS FILAS FROM egresos GROUP BY SEXO) v
LEFT JOIN (SELECT * FROM cat_codigos WHERE CATALOGO = 'SEXO') c
  ON c.CLAVE = CASE WHEN regexp_full_match(v.SEXO, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(v.SEXO, E' \t\n\r') AS INTEGER) END

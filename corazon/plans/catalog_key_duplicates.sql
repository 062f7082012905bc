-- Catalog keys listed more than once, with their entry count and sorted distinct labels.
SELECT CATALOGO, CLAVE, count(*) AS ENTRADAS, list_sort(list_distinct(list(DESCRIP))) AS ETIQUETAS
FROM (SELECT 'ENTIDADES' AS CATALOGO, CAST(EDO AS VARCHAR) AS CLAVE, DESCRIP FROM cat_entidades
      UNION ALL SELECT 'CIE10', CLAVE, NOMBRE FROM cat_cie10
      UNION ALL SELECT CATALOGO, CAST(CLAVE AS VARCHAR), DESCRIP FROM cat_codigos) t
GROUP BY CATALOGO, CLAVE
HAVING count(*) > 1

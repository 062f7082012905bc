-- uses: discharge_detail
SELECT * FROM (
  SELECT ID, ENTIDAD, ANIO, INGRE, EGRESO, DIAS_ESTA, CAST(EGRESO - INGRE AS INTEGER) AS DIFERENCIA,
         CASE WHEN INGRE > EGRESO THEN 'ORDEN'
              WHEN DIAS_ESTA IS NOT NULL AND abs(DIAS_ESTA - (EGRESO - INGRE)) > 1 THEN 'DIAS'
              WHEN DIAS_ESTA > 365 THEN 'LARGA' END AS TIPO
  FROM discharge_detail) t
WHERE TIPO IS NOT NULL

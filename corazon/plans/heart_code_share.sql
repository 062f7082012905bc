-- uses: discharge_latest_snapshot
SELECT SUJETO, ANIO, FILAS, FILAS_I, CAST(FILAS_I AS DOUBLE) / FILAS AS PROPORCION FROM (
  SELECT 'DEFUNCIONES' AS SUJETO, ANIO_REGIS AS ANIO, count(*) AS FILAS,
         count(*) FILTER (WHERE starts_with(CAUSA_DEF, 'I')) AS FILAS_I
  FROM defunciones GROUP BY ALL
  UNION ALL
  SELECT 'EGRESOS', TRY_CAST(regexp_extract(FUENTE, 'egresos_([0-9]+)', 1) AS INTEGER), count(*),
         count(*) FILTER (WHERE starts_with(AFECPRIN, 'I'))
  FROM discharge_latest_snapshot GROUP BY ALL) t

-- uses: mortality_detail
SELECT CATEGORIA,
  count(*) FILTER (WHERE ANIO_OCUR = 2015) AS A2015, count(*) FILTER (WHERE ANIO_OCUR = 2016) AS A2016,
  count(*) FILTER (WHERE ANIO_OCUR = 2017) AS A2017, count(*) FILTER (WHERE ANIO_OCUR = 2018) AS A2018,
  count(*) FILTER (WHERE ANIO_OCUR = 2019) AS A2019, count(*) FILTER (WHERE ANIO_OCUR = 2020) AS A2020,
  count(*) FILTER (WHERE ANIO_OCUR = 2021) AS A2021, count(*) FILTER (WHERE ANIO_OCUR = 2022) AS A2022,
  count(*) FILTER (WHERE ANIO_OCUR = 2023) AS A2023, count(*) FILTER (WHERE ANIO_OCUR = 2024) AS A2024,
  count(*) AS TOTAL
FROM (SELECT substr(CAUSA_DEF, 1, 3) AS CATEGORIA, ANIO_OCUR FROM mortality_detail
      WHERE ANIO_OCUR BETWEEN 2015 AND 2024) t
GROUP BY CATEGORIA

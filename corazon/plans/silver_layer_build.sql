-- uses: mortality_detail, mortality_summary, population_total, population_by_age, discharge_detail, discharge_summary
SELECT 'mortalidad_inegi_per_people' AS TABLA, count(*) AS FILAS FROM mortality_detail
UNION ALL SELECT 'mortalidad_inegi', count(*) FROM mortality_summary
UNION ALL SELECT 'poblacion_conapo_total_population', count(*) FROM population_total
UNION ALL SELECT 'poblacion_conapo', count(*) FROM population_by_age
UNION ALL SELECT 'egresos_dgis_per_people', count(*) FROM discharge_detail
UNION ALL SELECT 'egresos_dgis', count(*) FROM discharge_summary

-- Landed discharge rows occurring two or more times in identical form.
SELECT ID, FUENTE, FECHA_CORTE, INGRE, EGRESO, DIAS_ESTA, CVEEDAD, EDAD, NACIOEN, SEXO, ENTIDAD, MOTEGRE, AFECPRIN,
       VEZ, MES_ESTADISTICO, count(*) AS VECES
FROM egresos GROUP BY ALL HAVING count(*) >= 2

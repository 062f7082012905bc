-- Every landed discharge row exactly as often as it was landed.
SELECT ID, FUENTE, FECHA_CORTE, INGRE, EGRESO, DIAS_ESTA, CVEEDAD, EDAD, NACIOEN, SEXO, ENTIDAD, MOTEGRE, AFECPRIN,
       VEZ, MES_ESTADISTICO
FROM egresos

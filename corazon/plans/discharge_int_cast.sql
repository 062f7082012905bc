-- uses: discharge_typed
SELECT FUENTE, FECHA_CORTE, ID AS ID_TEXTO, ID_INT AS ID, DIAS_ESTA_INT AS DIAS_ESTA, CVEEDAD_INT AS CVEEDAD,
       EDAD_INT AS EDAD, ENTIDAD_INT AS ENTIDAD, VEZ_INT AS VEZ, MES_ESTADISTICO_INT AS MES_ESTADISTICO
FROM discharge_typed

-- Stays joined into episodes: a stay more than a day after all earlier discharges begins a new one.
WITH stays AS (SELECT DISTINCT * FROM estancias_paciente WHERE ALTA IS NOT NULL AND ALTA >= INGRESO),
starts AS (
  SELECT DISTINCT PACIENTE, INGRESO AS INICIO FROM stays s
  WHERE NOT EXISTS (SELECT 1 FROM stays e WHERE e.PACIENTE = s.PACIENTE AND e.INGRESO < s.INGRESO AND e.ALTA >= s.INGRESO - 1)
),
placed AS (SELECT s.*, (SELECT max(b.INICIO) FROM starts b WHERE b.PACIENTE = s.PACIENTE AND b.INICIO <= s.INGRESO) AS INICIO FROM stays s)
SELECT PACIENTE, INICIO, max(ALTA) AS FIN, CAST(max(ALTA) - INICIO AS INTEGER) AS DIAS, count(*) AS ESTANCIAS,
  count(DISTINCT CLUES) AS HOSPITALES, arg_min(ENTIDAD, (-epoch(ALTA), ENTIDAD)) AS ENTIDAD,
  coalesce(bool_or(starts_with(AFECPRIN, 'I')), false) AS CORAZON, coalesce(bool_or(MOTEGRE = 5), false) AS DEFUNCION
FROM placed GROUP BY PACIENTE, INICIO

-- Every pair of a stay with another patient's infectious stay that shares a day in the same hospital.
WITH stays AS (
  SELECT PACIENTE, CLUES, INGRESO, ALTA, coalesce(bool_or(AFECPRIN[1] IN ('A', 'B')), false) AS infectious
  FROM estancias_paciente WHERE CLUES IS NOT NULL AND ALTA >= INGRESO GROUP BY ALL
),
pairs AS (
  SELECT s.*, o.PACIENTE AS other, greatest(s.INGRESO, o.INGRESO) AS since, least(s.ALTA, o.ALTA) AS until
  FROM stays s JOIN stays o ON o.CLUES = s.CLUES AND o.infectious AND o.PACIENTE <> s.PACIENTE AND o.INGRESO <= s.ALTA AND o.ALTA >= s.INGRESO
),
days AS (SELECT *, unnest(generate_series(since, until, INTERVAL 1 DAY)) AS day FROM pairs)
SELECT PACIENTE, CLUES, INGRESO, ALTA, count(DISTINCT other) AS CONTACTOS, CAST(count(DISTINCT day) AS INTEGER) AS DIAS
FROM days GROUP BY PACIENTE, CLUES, INGRESO, ALTA

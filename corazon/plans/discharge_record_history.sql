-- A version begins where the snapshot before lacks it and ends at the first later snapshot that lacks it.
WITH snapshots AS (
  SELECT FUENTE, FECHA_CORTE, lag(FECHA_CORTE) OVER (PARTITION BY FUENTE ORDER BY FECHA_CORTE) AS before
  FROM (SELECT DISTINCT FUENTE, FECHA_CORTE FROM egresos)
),
held AS (
  SELECT FUENTE, ID, FECHA_CORTE,
    {'a': INGRE, 'b': EGRESO, 'c': DIAS_ESTA, 'd': CVEEDAD, 'e': EDAD, 'f': NACIOEN, 'g': SEXO, 'h': ENTIDAD, 'i': MOTEGRE, 'j': AFECPRIN, 'k': VEZ, 'l': MES_ESTADISTICO} AS v
  FROM egresos
  QUALIFY row_number() OVER (PARTITION BY FUENTE, ID, FECHA_CORTE ORDER BY INGRE DESC NULLS LAST, EGRESO DESC NULLS LAST, DIAS_ESTA DESC NULLS LAST,
    CVEEDAD DESC NULLS LAST, EDAD DESC NULLS LAST, NACIOEN DESC NULLS LAST, SEXO DESC NULLS LAST, ENTIDAD DESC NULLS LAST,
    MOTEGRE DESC NULLS LAST, AFECPRIN DESC NULLS LAST, VEZ DESC NULLS LAST, MES_ESTADISTICO DESC NULLS LAST) = 1
),
starts AS (
  SELECT h.* FROM held h JOIN snapshots s USING (FUENTE, FECHA_CORTE)
  LEFT JOIN held p ON p.FUENTE = h.FUENTE AND p.ID = h.ID AND p.FECHA_CORTE = s.before AND p.v IS NOT DISTINCT FROM h.v
  WHERE p.ID IS NULL
),
ends AS (
  SELECT h.FUENTE, h.ID, h.FECHA_CORTE, min(s.FECHA_CORTE) AS HASTA
  FROM starts h JOIN snapshots s ON s.FUENTE = h.FUENTE AND s.FECHA_CORTE > h.FECHA_CORTE
  LEFT JOIN held n ON n.FUENTE = h.FUENTE AND n.ID = h.ID AND n.FECHA_CORTE = s.FECHA_CORTE AND n.v IS NOT DISTINCT FROM h.v
  WHERE n.ID IS NULL GROUP BY ALL
)
SELECT FUENTE, ID, FECHA_CORTE AS DESDE, HASTA, v.a, v.b, v.c, v.d, v.e, v.f, v.g, v.h, v.i, v.j, v.k, v.l
FROM starts LEFT JOIN ends USING (FUENTE, ID, FECHA_CORTE)

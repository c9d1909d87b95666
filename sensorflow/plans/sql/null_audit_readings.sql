WITH l AS (SELECT * FROM {long}), n AS (SELECT count(*) AS n FROM l), m AS (
  SELECT 'time' AS column_name, count(*) FILTER (WHERE time IS NULL) AS n_missing, 0 AS n_nan FROM l
  UNION ALL SELECT 'value', count(*) FILTER (WHERE value IS NULL), count(*) FILTER (WHERE isnan(value)) FROM l
  UNION ALL SELECT 'room', count(*) FILTER (WHERE room IS NULL OR room = ''), 0 FROM l
  UNION ALL SELECT 'sensor', count(*) FILTER (WHERE sensor IS NULL OR sensor = ''), 0 FROM l
)
SELECT column_name, n_missing, n_nan, CASE WHEN n > 0 THEN n_missing / n END AS missing_fraction FROM m, n

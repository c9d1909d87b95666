WITH l AS (SELECT * FROM {labelled}), n AS (SELECT count(*) AS n FROM l), m AS (
  SELECT 'co2_value' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE co2_value IS NULL) AS n_missing FROM l
  UNION ALL SELECT 'temp_value', 'double', count(*) FILTER (WHERE temp_value IS NULL) FROM l
  UNION ALL SELECT 'light_value', 'double', count(*) FILTER (WHERE light_value IS NULL) FROM l
  UNION ALL SELECT 'humidity_value', 'double', count(*) FILTER (WHERE humidity_value IS NULL) FROM l
  UNION ALL SELECT 'time', 'timestamp', count(*) FILTER (WHERE time IS NULL) FROM l
  UNION ALL SELECT 'room', 'string', count(*) FILTER (WHERE room IS NULL OR room = '') FROM l
  UNION ALL SELECT 'label', 'int', count(*) FILTER (WHERE label IS NULL) FROM l
)
SELECT column_name, data_type, n_missing, n_missing / n AS missing_fraction FROM m, n WHERE n_missing > 0

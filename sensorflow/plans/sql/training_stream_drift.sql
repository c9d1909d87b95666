WITH -- Greatest difference between the cumulative shares of training and message values.
v AS (
  UNPIVOT (SELECT 1 AS train, co2_value, temp_value, light_value, humidity_value FROM {keyed} WHERE split = 'train'
           UNION ALL
           SELECT 0, co2_value, temp_value, light_value, humidity_value FROM {scorable} WHERE reason IS NULL)
  ON co2_value, temp_value, light_value, humidity_value INTO NAME column_name VALUE value
), c AS (
  SELECT column_name, value, sum(train) AS t, sum(1 - train) AS s FROM v WHERE NOT isnan(value) GROUP BY ALL
), r AS (
  SELECT column_name, sum(t) OVER upto AS t, sum(s) OVER upto AS s, sum(t) OVER every_row AS nt, sum(s) OVER every_row AS ns
  FROM c WINDOW upto AS (PARTITION BY column_name ORDER BY value), every_row AS (PARTITION BY column_name)
)
SELECT n.column_name, coalesce(max(nt), 0)::BIGINT AS n_train, coalesce(max(ns), 0)::BIGINT AS n_stream,
       max(abs(t / nullif(nt, 0) - s / nullif(ns, 0))) AS drift
FROM (SELECT unnest(['co2_value', 'temp_value', 'light_value', 'humidity_value']) AS column_name) n LEFT JOIN r USING (column_name)
GROUP BY n.column_name

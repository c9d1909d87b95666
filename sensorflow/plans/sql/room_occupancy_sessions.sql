WITH o AS (
  SELECT room, time, count(*) AS n, sum(co2_value) AS s, count(co2_value) AS c
  FROM {labelled}
  WHERE label = 1 AND room IS NOT NULL AND time IS NOT NULL
  GROUP BY room, time
), f AS (
  SELECT *, CASE WHEN lag(time) OVER w IS NULL OR epoch(time) - epoch(lag(time) OVER w) > 300 THEN 1 ELSE 0 END AS new
  FROM o WINDOW w AS (PARTITION BY room ORDER BY time)
), g AS (
  SELECT *, sum(new) OVER (PARTITION BY room ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM f
)
SELECT room, min(time) AS session_start, max(time) AS session_end, sum(n)::BIGINT AS n_rows,
       (epoch(max(time)) - epoch(min(time)))::BIGINT AS duration_s,
       CASE WHEN sum(c) > 0 THEN sum(s) / sum(c) END AS avg_co2
FROM g GROUP BY room, session

WITH t AS (
  SELECT DISTINCT l.room, l.sensor, l.time, k.period_s
  FROM {long} l JOIN sensor_kinds k ON k.sensor = l.sensor
  WHERE l.time IS NOT NULL
), p AS (
  SELECT room, sensor, period_s, lag(time) OVER (PARTITION BY room, sensor ORDER BY time) AS gap_start, time AS gap_end
  FROM t
)
SELECT room, sensor, gap_start, gap_end, epoch(gap_end)::BIGINT - epoch(gap_start)::BIGINT AS gap_s
FROM p
WHERE gap_start IS NOT NULL AND epoch(gap_end)::BIGINT - epoch(gap_start)::BIGINT > 3 * period_s

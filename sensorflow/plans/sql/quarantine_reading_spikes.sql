WITH -- Readings against the median, and the median distance from it, of their series from 300 s before to 300 s after.
good AS (
  SELECT *, row_number() OVER () AS n
  FROM {long} WHERE time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND sensor IN ('co2', 'temperature', 'humidity')
), centred AS (
  SELECT *, median(value) OVER (PARTITION BY room, sensor ORDER BY epoch(time) RANGE BETWEEN 300 PRECEDING AND 300 FOLLOWING) AS mid
  FROM good
), spread AS (
  SELECT c.n, median(abs(g.value - c.mid)) AS spread
  FROM centred c JOIN good g ON g.room = c.room AND g.sensor = c.sensor AND abs(epoch(g.time) - epoch(c.time)) <= 300
  GROUP BY c.n
)
SELECT time, value, room, sensor, mid AS median, abs(value - mid) > 14.826 * spread AS is_spike
FROM centred JOIN spread USING (n)

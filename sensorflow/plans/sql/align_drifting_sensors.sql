WITH -- Every motion reading with the latest reading of each other sensor, at most one sampling period old.
one AS (
  SELECT room, sensor, time, max(value) AS value
  FROM {long} WHERE time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY ALL
)
SELECT p.value AS pir_value, c.value AS co2_value, t.value AS temp_value, l.value AS light_value, h.value AS humidity_value, p.time, p.room
FROM (SELECT * FROM one WHERE sensor = 'pir') p
ASOF JOIN (SELECT * FROM one WHERE sensor = 'co2') c ON c.room = p.room AND c.time <= p.time
ASOF JOIN (SELECT * FROM one WHERE sensor = 'temperature') t ON t.room = p.room AND t.time <= p.time
ASOF JOIN (SELECT * FROM one WHERE sensor = 'light') l ON l.room = p.room AND l.time <= p.time
ASOF JOIN (SELECT * FROM one WHERE sensor = 'humidity') h ON h.room = p.room AND h.time <= p.time
WHERE epoch(p.time) - epoch(c.time) <= (SELECT period_s FROM sensor_kinds WHERE sensor = 'co2')
  AND epoch(p.time) - epoch(t.time) <= (SELECT period_s FROM sensor_kinds WHERE sensor = 'temperature')
  AND epoch(p.time) - epoch(l.time) <= (SELECT period_s FROM sensor_kinds WHERE sensor = 'light')
  AND epoch(p.time) - epoch(h.time) <= (SELECT period_s FROM sensor_kinds WHERE sensor = 'humidity')

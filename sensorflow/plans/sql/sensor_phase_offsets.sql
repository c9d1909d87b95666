WITH r AS (
  SELECT l.room, l.sensor, k.period_s,
         make_timestamp((epoch(l.time)::BIGINT - epoch(l.time)::BIGINT % 600) * 1000000) AS window_start,
         epoch(l.time)::BIGINT % k.period_s AS phase
  FROM {long} l JOIN sensor_kinds k ON k.sensor = l.sensor
  WHERE l.time IS NOT NULL AND l.room IS NOT NULL
    AND l.sensor IN ('pir', 'co2', 'temperature', 'light', 'humidity')
), p AS (
  SELECT room, sensor, window_start, period_s, phase, count(*) AS n FROM r GROUP BY ALL
), d AS (
  SELECT room, sensor, window_start, period_s, sum(n) AS n_readings,
         arg_max(phase, n * 1000000 - phase) AS phase_s
  FROM p GROUP BY room, sensor, window_start, period_s
)
SELECT d.room, d.window_start, d.sensor, d.n_readings::BIGINT AS n_readings, d.phase_s::INTEGER AS phase_s,
       ref.phase_s::INTEGER AS pir_phase_s,
       CASE WHEN ref.phase_s IS NULL THEN NULL
            ELSE ((d.phase_s - ref.phase_s) % least(d.period_s, ref.period_s) + least(d.period_s, ref.period_s))
                 % least(d.period_s, ref.period_s) END::INTEGER AS shift_s
FROM d LEFT JOIN (SELECT room, window_start, phase_s, period_s FROM d WHERE sensor = 'pir') ref
  ON ref.room = d.room AND ref.window_start = d.window_start

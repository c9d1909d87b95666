WITH s AS (SELECT DISTINCT room, sensor FROM {long} WHERE time IS NOT NULL),
five AS (SELECT unnest(['pir', 'co2', 'temperature', 'light', 'humidity']) AS sensor),
rooms AS (SELECT DISTINCT room FROM s)
SELECT r.room,
       CAST((SELECT count(*) FROM s WHERE s.room IS NOT DISTINCT FROM r.room AND s.sensor IN (SELECT sensor FROM five)) AS INTEGER) AS n_sensors,
       coalesce((SELECT string_agg(f.sensor, ',' ORDER BY f.sensor) FROM five f
                 WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.room IS NOT DISTINCT FROM r.room AND s.sensor = f.sensor)), '') AS missing,
       coalesce((SELECT string_agg(s.sensor, ',' ORDER BY s.sensor) FROM s
                 WHERE s.room IS NOT DISTINCT FROM r.room AND s.sensor NOT IN (SELECT sensor FROM five)), '') AS extra
FROM rooms r

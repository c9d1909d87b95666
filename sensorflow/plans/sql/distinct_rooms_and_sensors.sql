SELECT 'all' AS scope,
       count(DISTINCT room) + max(CASE WHEN room IS NULL THEN 1 ELSE 0 END) AS n_rooms,
       count(DISTINCT sensor) + max(CASE WHEN sensor IS NULL THEN 1 ELSE 0 END) AS n_sensors
FROM {long}
UNION ALL
SELECT sensor, count(DISTINCT room) + max(CASE WHEN room IS NULL THEN 1 ELSE 0 END), 1
FROM {long} GROUP BY sensor

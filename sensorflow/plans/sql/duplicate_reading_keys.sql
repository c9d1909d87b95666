SELECT room, sensor, time, count(*) AS n_rows, count(DISTINCT value) AS n_values
FROM {long}
WHERE room IS NOT NULL AND sensor IS NOT NULL AND time IS NOT NULL
GROUP BY room, sensor, time
HAVING count(*) > 1

SELECT sensor, min(time) AS first_time, max(time) AS last_time FROM {long} WHERE sensor IS NOT NULL GROUP BY sensor
UNION ALL SELECT NULL, min(time), max(time) FROM {long}

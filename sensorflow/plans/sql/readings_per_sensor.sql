SELECT sensor, count(room) AS n_readings FROM {long} GROUP BY sensor

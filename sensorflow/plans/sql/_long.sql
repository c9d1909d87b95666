-- Long readings: one row per raw line, room and sensor named by the file's path.
SELECT make_timestamp(epoch * 1000000) AS time,
       reading AS value,
       string_split(file_path, '/')[-2] AS room,
       regexp_replace(string_split(file_path, '/')[-1], '\.csv$', '') AS sensor
FROM sensor_readings

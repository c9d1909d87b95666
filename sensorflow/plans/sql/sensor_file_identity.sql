SELECT file_path, string_split(file_path, '/')[-2] AS room,
       regexp_replace(string_split(file_path, '/')[-1], '\.csv$', '') AS sensor, count(*) AS n_lines
FROM sensor_readings GROUP BY file_path

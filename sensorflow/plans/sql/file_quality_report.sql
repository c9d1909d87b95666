WITH lines AS (SELECT file_path, epoch, reading, count(*) AS n FROM sensor_readings GROUP BY ALL),
per_epoch AS (
  SELECT file_path, epoch, sum(n) AS n, count(*) AS n_distinct, count(reading) AS n_readings FROM lines GROUP BY ALL
)
SELECT f.file_path, f.n_lines, f.n_null_epoch, f.n_null_reading, f.n_nan_reading,
       f.n_lines - d.n_distinct AS n_repeated, d.n_conflicting, f.first_epoch, f.last_epoch
FROM (
  SELECT file_path, count(*) AS n_lines, count(*) FILTER (WHERE epoch IS NULL) AS n_null_epoch,
         count(*) FILTER (WHERE reading IS NULL) AS n_null_reading, count(*) FILTER (WHERE isnan(reading)) AS n_nan_reading,
         min(epoch) AS first_epoch, max(epoch) AS last_epoch
  FROM sensor_readings GROUP BY file_path
) f JOIN (
  SELECT file_path, sum(n_distinct) AS n_distinct,
         count(*) FILTER (WHERE epoch IS NOT NULL AND n_readings > 1) AS n_conflicting
  FROM per_epoch GROUP BY file_path
) d ON d.file_path = f.file_path

SELECT sensor,
       count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max,
       count(*) FILTER (WHERE value IS NULL) AS n_null, count(*) FILTER (WHERE isnan(value)) AS n_nan
FROM (SELECT sensor, value, CASE WHEN NOT isnan(value) THEN value END AS v FROM {long})
GROUP BY sensor

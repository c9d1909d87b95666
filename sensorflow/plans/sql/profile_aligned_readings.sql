SELECT 'pir_value' AS column_name, count(pir_value) AS n, avg(pir_value) AS mean, stddev_samp(pir_value) AS stddev,
       min(pir_value) AS min, max(pir_value) AS max, count(*) - count(pir_value) AS n_missing FROM {aligned}
UNION ALL SELECT 'co2_value', count(co2_value), avg(co2_value), stddev_samp(co2_value), min(co2_value), max(co2_value),
       count(*) - count(co2_value) FROM {aligned}
UNION ALL SELECT 'temp_value', count(temp_value), avg(temp_value), stddev_samp(temp_value), min(temp_value), max(temp_value),
       count(*) - count(temp_value) FROM {aligned}
UNION ALL SELECT 'light_value', count(light_value), avg(light_value), stddev_samp(light_value), min(light_value),
       max(light_value), count(*) - count(light_value) FROM {aligned}
UNION ALL SELECT 'humidity_value', count(humidity_value), avg(humidity_value), stddev_samp(humidity_value),
       min(humidity_value), max(humidity_value), count(*) - count(humidity_value) FROM {aligned}

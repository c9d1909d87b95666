SELECT CASE WHEN d < 0 THEN 'early' WHEN d < 10 THEN 'lt_10s' WHEN d < 60 THEN 'lt_1m'
            WHEN d < 3600 THEN 'lt_1h' WHEN d < 86400 THEN 'lt_1d' ELSE 'ge_1d' END AS bucket,
       count(*) AS n_messages, max(d) AS max_delay_s
FROM (SELECT (epoch_us(arrival) - epoch_us(time)) / 1000000.0 AS d FROM {parsed} WHERE time IS NOT NULL)
GROUP BY 1

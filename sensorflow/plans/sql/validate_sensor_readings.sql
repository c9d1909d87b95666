SELECT time, value, room, sensor,
       CASE WHEN time IS NULL THEN 'null_time' WHEN value IS NULL THEN 'null_value'
            WHEN isnan(value) THEN 'nan_value' END AS reason
FROM {long}

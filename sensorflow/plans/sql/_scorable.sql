-- Parsed messages with the first reason they cannot be scored (NULL when they can).
SELECT *,
       CASE WHEN text IS NULL OR text = '' THEN 'no_value'
            WHEN n_fields < 6 THEN 'too_few_fields'
            WHEN co2_value IS NULL OR isnan(co2_value) OR temp_value IS NULL OR isnan(temp_value)
              OR light_value IS NULL OR isnan(light_value) OR humidity_value IS NULL OR isnan(humidity_value)
              THEN 'bad_number'
            WHEN time IS NULL THEN 'bad_time'
            WHEN room IS NULL THEN 'no_room' END AS reason
FROM {parsed}

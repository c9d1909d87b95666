-- Occupancy label from motion: NULL/NaN -> NULL, above zero -> 1, else 0.
SELECT co2_value, temp_value, light_value, humidity_value, time, room,
       CAST(CASE WHEN pir_value IS NULL OR isnan(pir_value) THEN NULL
                 WHEN pir_value > 0 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM {aligned}

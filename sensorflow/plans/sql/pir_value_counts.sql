SELECT pir_value, count(*) AS n_rows FROM {aligned} GROUP BY pir_value

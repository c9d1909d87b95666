SELECT 'raw' AS stage, (SELECT count(*) FROM sensor_readings) AS n_rows
UNION ALL SELECT 'long', (SELECT count(*) FROM {long})
UNION ALL SELECT 'slice_pir', (SELECT count(*) FROM {long} WHERE sensor = 'pir')
UNION ALL SELECT 'slice_co2', (SELECT count(*) FROM {long} WHERE sensor = 'co2')
UNION ALL SELECT 'slice_temperature', (SELECT count(*) FROM {long} WHERE sensor = 'temperature')
UNION ALL SELECT 'slice_light', (SELECT count(*) FROM {long} WHERE sensor = 'light')
UNION ALL SELECT 'slice_humidity', (SELECT count(*) FROM {long} WHERE sensor = 'humidity')
UNION ALL SELECT 'aligned', (SELECT count(*) FROM {aligned})
UNION ALL SELECT 'labelled', (SELECT count(*) FROM {labelled})

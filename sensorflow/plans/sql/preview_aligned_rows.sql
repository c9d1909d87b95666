SELECT pir_value, co2_value, temp_value, light_value, humidity_value, time, room
FROM {aligned}
ORDER BY time, room, pir_value NULLS FIRST, co2_value NULLS FIRST, temp_value NULLS FIRST,
         light_value NULLS FIRST, humidity_value NULLS FIRST
LIMIT 10

SELECT pir_value, co2_value, temp_value, light_value, humidity_value, time, room FROM {aligned}

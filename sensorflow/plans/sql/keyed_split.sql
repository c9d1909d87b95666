SELECT co2_value, temp_value, light_value, humidity_value, time, room, label, split FROM {keyed}

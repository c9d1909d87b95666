SELECT room, time, value AS co2_value FROM {long} WHERE sensor = 'co2'

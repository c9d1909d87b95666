SELECT time, value, room, sensor FROM {long} WHERE time IS NOT NULL

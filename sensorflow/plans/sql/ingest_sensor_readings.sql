SELECT time, value, room, sensor FROM {long}

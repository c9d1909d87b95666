-- Five-sensor alignment: exact (room, time) matches, repeated readings multiply.
SELECT p.value AS pir_value, c.value AS co2_value, t.value AS temp_value,
       l.value AS light_value, h.value AS humidity_value, p.time, p.room
FROM {long} p
JOIN {long} c ON c.room = p.room AND c.time = p.time AND c.sensor = 'co2'
JOIN {long} t ON t.room = p.room AND t.time = p.time AND t.sensor = 'temperature'
JOIN {long} l ON l.room = p.room AND l.time = p.time AND l.sensor = 'light'
JOIN {long} h ON h.room = p.room AND h.time = p.time AND h.sensor = 'humidity'
WHERE p.sensor = 'pir'

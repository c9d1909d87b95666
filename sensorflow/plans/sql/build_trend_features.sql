WITH -- Averages of the finite readings from 300 s and 1800 s to 1 s before each labelled row.
good AS (
  SELECT room, sensor, epoch(time) AS s, value FROM {long} WHERE time IS NOT NULL AND isfinite(value)
), asked AS (
  SELECT DISTINCT room, time, epoch(time) AS s FROM {labelled}
), past AS (
  SELECT a.room, a.time,
         avg(value) FILTER (sensor = 'co2' AND a.s - g.s <= 300) AS co2_5, avg(value) FILTER (sensor = 'co2') AS co2_30,
         avg(value) FILTER (sensor = 'temperature' AND a.s - g.s <= 300) AS temp_5, avg(value) FILTER (sensor = 'temperature') AS temp_30,
         avg(value) FILTER (sensor = 'light' AND a.s - g.s <= 300) AS light_5, avg(value) FILTER (sensor = 'light') AS light_30,
         avg(value) FILTER (sensor = 'humidity' AND a.s - g.s <= 300) AS humidity_5, avg(value) FILTER (sensor = 'humidity') AS humidity_30
  FROM asked a JOIN good g ON g.room = a.room AND g.s < a.s AND g.s >= a.s - 1800
  GROUP BY a.room, a.time
)
SELECT co2_value, temp_value, light_value, humidity_value, r.time, r.room, label,
       co2_5, co2_30, temp_5, temp_30, light_5, light_30, humidity_5, humidity_30
FROM {labelled} r LEFT JOIN past p ON p.room = r.room AND p.time = r.time

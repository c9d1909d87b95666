WITH t AS (
  SELECT room, time,
         count(*) FILTER (WHERE sensor = 'pir') AS n_pir,
         count(*) FILTER (WHERE sensor = 'co2') AS n_co2,
         count(*) FILTER (WHERE sensor = 'temperature') AS n_temperature,
         count(*) FILTER (WHERE sensor = 'light') AS n_light,
         count(*) FILTER (WHERE sensor = 'humidity') AS n_humidity
  FROM {long} WHERE time IS NOT NULL GROUP BY room, time
), r AS (
  SELECT room,
         count(*) FILTER (WHERE n_pir > 0) AS pir_times,
         count(*) FILTER (WHERE n_pir > 0 AND n_co2 > 0 AND n_temperature > 0 AND n_light > 0 AND n_humidity > 0) AS aligned_times
  FROM t GROUP BY room
)
SELECT r.room, pir_times, aligned_times, coalesce(a.n, 0) AS aligned_rows,
       CASE WHEN pir_times > 0 THEN aligned_times / pir_times END AS yield
FROM r LEFT JOIN (SELECT room, count(*) AS n FROM {aligned} GROUP BY room) a ON a.room = r.room

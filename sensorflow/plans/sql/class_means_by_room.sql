SELECT room, label, count(*) AS n_rows, avg(co2_value) AS avg_co2, avg(temp_value) AS avg_temp,
       avg(light_value) AS avg_light, avg(humidity_value) AS avg_humidity
FROM {labelled} WHERE label IS NOT NULL GROUP BY room, label

SELECT co2_value, temp_value, light_value, humidity_value, time, room, label,
       CASE WHEN rank <= 0.8 THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, CASE WHEN count(*) OVER () <= 1 THEN 0.0 ELSE percent_rank() OVER (ORDER BY time NULLS FIRST) END AS rank
      FROM {labelled})

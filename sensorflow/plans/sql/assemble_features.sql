WITH idx AS (
  SELECT room, row_number() OVER (ORDER BY count(*) DESC, room) - 1 AS i
  FROM {keyed} WHERE split = 'train' AND room IS NOT NULL GROUP BY room
), k AS (SELECT count(*) AS k FROM idx)
SELECT l.room, l.time, l.label,
       CASE WHEN ok THEN list_concat([l.co2_value, l.temp_value, l.light_value, l.humidity_value],
            CASE WHEN k.k <= 1 THEN CAST([] AS DOUBLE[])
                 ELSE list_transform(range(k.k - 1), lambda j: CASE WHEN j = idx.i THEN 1.0 ELSE 0.0 END) END) END AS features,
       CASE WHEN ok THEN 'ok' ELSE 'rejected' END AS status
FROM (SELECT *, co2_value IS NOT NULL AND NOT isnan(co2_value) AND temp_value IS NOT NULL AND NOT isnan(temp_value)
                AND light_value IS NOT NULL AND NOT isnan(light_value) AND humidity_value IS NOT NULL
                AND NOT isnan(humidity_value) AS ok
      FROM {labelled}) l
CROSS JOIN k LEFT JOIN idx ON idx.room = l.room

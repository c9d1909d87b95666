WITH idx AS (
  SELECT room, row_number() OVER (ORDER BY count(*) DESC, room) - 1 AS i
  FROM {keyed} WHERE split = 'train' AND room IS NOT NULL GROUP BY room
), k AS (SELECT count(*) AS k FROM idx)
SELECT l.room, l.time,
       CASE WHEN k.k <= 1 THEN CAST([] AS DOUBLE[])
            ELSE list_transform(range(k.k - 1), lambda j: CASE WHEN j = idx.i THEN 1.0 ELSE 0.0 END) END AS room_vec
FROM {labelled} l CROSS JOIN k LEFT JOIN idx ON idx.room = l.room

SELECT room, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, room) - 1 AS DOUBLE) AS room_index
FROM {keyed} WHERE split = 'train' AND room IS NOT NULL GROUP BY room

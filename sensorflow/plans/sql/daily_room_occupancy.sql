SELECT room, CAST(time AS DATE) AS day, count(*) AS n_rows, count(*) FILTER (WHERE label = 1) AS n_occupied,
       count(*) FILTER (WHERE label = 1) / count(*) AS occupied_share
FROM {labelled} WHERE label IS NOT NULL GROUP BY room, CAST(time AS DATE)

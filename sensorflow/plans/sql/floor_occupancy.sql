SELECT i.floor, count(DISTINCT l.room) AS n_rooms, count(*) AS n_rows, count(*) FILTER (WHERE l.label = 1) AS n_occupied,
       count(*) FILTER (WHERE l.label = 1) / count(*) AS occupied_share
FROM {labelled} l LEFT JOIN room_info i ON i.room = l.room
WHERE l.label IS NOT NULL
GROUP BY i.floor

SELECT t.room_type, count(DISTINCT l.room) AS n_rooms, count(*) AS n_rows,
       count(*) FILTER (WHERE l.label = 1) AS n_occupied, count(*) FILTER (WHERE l.label = 1) / count(*) AS occupied_share
FROM {labelled} l
LEFT JOIN (SELECT room, nullif(lower(regexp_replace(room_type, '^\s+|\s+$', '', 'g')), '') AS room_type FROM room_info) t
  ON t.room = l.room
WHERE l.label IS NOT NULL
GROUP BY t.room_type

SELECT room, count(*) AS n_messages
FROM {parsed}
WHERE room IS NOT NULL AND room NOT IN (SELECT room FROM {keyed} WHERE split = 'train' AND room IS NOT NULL)
GROUP BY room

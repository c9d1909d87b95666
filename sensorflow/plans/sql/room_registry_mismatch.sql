WITH f AS (SELECT DISTINCT string_split(file_path, '/')[-2] AS room FROM sensor_readings),
r AS (SELECT DISTINCT room FROM room_info WHERE room IS NOT NULL)
SELECT room, 'files_only' AS side,
       (SELECT min(r.room) FROM r WHERE lower(regexp_replace(r.room, '^\s+|\s+$', '', 'g'))
                                      = lower(regexp_replace(f.room, '^\s+|\s+$', '', 'g'))) AS near_match
FROM f WHERE room IS NOT NULL AND room NOT IN (SELECT room FROM r)
UNION ALL
SELECT room, 'registry_only',
       (SELECT min(f.room) FROM f WHERE lower(regexp_replace(f.room, '^\s+|\s+$', '', 'g'))
                                      = lower(regexp_replace(r.room, '^\s+|\s+$', '', 'g')))
FROM r WHERE room NOT IN (SELECT room FROM f WHERE room IS NOT NULL)

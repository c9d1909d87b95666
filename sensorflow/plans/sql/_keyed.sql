-- Keyed 80/20 split: md5 of '142|room|time', first 8 hex digits, modulo 100.
SELECT *, CASE WHEN ('0x' || substr(md5('142|' || room || '|' || strftime(time, '%Y-%m-%d %H:%M:%S')), 1, 8))::BIGINT % 100 < 80
               THEN 'train' ELSE 'test' END AS split
FROM {labelled}

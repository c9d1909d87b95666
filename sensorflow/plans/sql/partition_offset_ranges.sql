SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS n_messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing_offsets,
       timezone('UTC', min("timestamp")) AS first_arrival, timezone('UTC', max("timestamp")) AS last_arrival
FROM input_messages GROUP BY topic, "partition"

SELECT first."partition" AS "partition", first."offset" AS "offset", first."timestamp" AS "timestamp",
       decode(value) AS value, n_copies
FROM (
  SELECT value,
         arg_min({'partition': "partition", 'offset': "offset", 'timestamp': timezone('UTC', "timestamp")},
                 {'t': "timestamp", 'p': "partition", 'o': "offset"}) AS first,
         count(*) AS n_copies
  FROM input_messages WHERE value IS NOT NULL AND octet_length(value) > 0
  GROUP BY value
)

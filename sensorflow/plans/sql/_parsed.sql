-- Messages parsed into the six scoring fields; bad text gives NULL, never an error.
SELECT "partition", "offset", arrival, text,
       CASE WHEN regexp_full_match(f0, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              OR regexp_full_match(lower(f0), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(f0 AS DOUBLE) END AS co2_value,
       CASE WHEN regexp_full_match(f1, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              OR regexp_full_match(lower(f1), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(f1 AS DOUBLE) END AS temp_value,
       CASE WHEN regexp_full_match(f2, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              OR regexp_full_match(lower(f2), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(f2 AS DOUBLE) END AS light_value,
       CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              OR regexp_full_match(lower(f3), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(f3 AS DOUBLE) END AS humidity_value,
       coalesce(try_strptime(f4, '%Y-%m-%d %H:%M:%S'), try_strptime(f4, '%Y-%m-%dT%H:%M:%S')) AS time,
       f5 AS room,
       n_fields
FROM (
  SELECT "partition", "offset", arrival, text, len(parts) AS n_fields,
         nullif(trim(parts[1], ' '), '') AS f0, nullif(trim(parts[2], ' '), '') AS f1, nullif(trim(parts[3], ' '), '') AS f2,
         nullif(trim(parts[4], ' '), '') AS f3, nullif(trim(parts[5], ' '), '') AS f4, nullif(trim(parts[6], ' '), '') AS f5
  FROM (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS arrival, text, string_split(text, ',') AS parts
    FROM (SELECT *, decode(value) AS text FROM input_messages)
  )
)

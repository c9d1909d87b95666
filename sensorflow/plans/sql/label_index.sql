SELECT label, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS label_index
FROM {labelled} WHERE label IS NOT NULL GROUP BY label

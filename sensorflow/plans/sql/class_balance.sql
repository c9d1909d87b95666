SELECT label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM {labelled} GROUP BY label

WITH s AS (
  SELECT co2_value AS score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM {labelled}
  WHERE label IS NOT NULL AND co2_value IS NOT NULL AND NOT isnan(co2_value)
  GROUP BY co2_value
), c AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before
  FROM s
)
SELECT coalesce(sum(pos), 0)::BIGINT AS n_pos, coalesce(sum(neg), 0)::BIGINT AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_before + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM c

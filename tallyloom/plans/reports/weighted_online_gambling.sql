-- uses: typed_answers
SELECT sex_clean, age_band, count(*) AS n, 100 * avg(online_flag) AS unweighted_pct,
    100 * sum(weight * online_flag) FILTER (weight > 0) / sum(weight) FILTER (weight > 0) AS weighted_pct,
    coalesce(sum(weight) FILTER (weight > 0), 0) AS weight_sum, count(*) - count(*) FILTER (weight > 0) AS bad_weights
FROM typed_answers
WHERE sex_clean <> 'missing' AND age_band <> 'missing' AND online_flag IN (0, 1)
GROUP BY sex_clean, age_band

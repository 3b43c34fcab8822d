-- uses: health_analysis_ready
SELECT
    coalesce(pgsi_category, 'missing') AS pgsi_category,
    coalesce(pgsi_3cat, 'missing') AS pgsi_3cat,
    CASE
        WHEN pgsi_score > -0.1 AND pgsi_score <= 0 THEN 'No risk' WHEN pgsi_score > 0 AND pgsi_score <= 2 THEN 'Low risk'
        WHEN pgsi_score > 2 AND pgsi_score <= 27 THEN 'At-risk gambling' ELSE 'missing'
    END AS score_band,
    count(*) AS n,
    count(*) FILTER (problem_gambling = 1) AS n_flagged
FROM health_analysis_ready
GROUP BY 1, 2, 3

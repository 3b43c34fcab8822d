-- uses: health_analysis_ready, panel_analysis_ready
WITH outcomes(measure, segment, value) AS (
    SELECT 'ghq12_score', unnest(['all', income_group]), ghq12_score FROM health_analysis_ready
    UNION ALL SELECT 'pgsi_score', unnest(['all', pgsi_category]), pgsi_score FROM health_analysis_ready
    UNION ALL SELECT 'mental_health_score', 'all', mental_health_score FROM panel_analysis_ready
    UNION ALL SELECT 'anxiety_level', 'all', anxiety_level FROM panel_analysis_ready
)
SELECT measure, segment, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS minimum,
    quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM outcomes
WHERE segment IS NOT NULL AND value IS NOT NULL
GROUP BY ALL

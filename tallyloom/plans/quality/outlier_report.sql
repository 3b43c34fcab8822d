-- uses: panel_analytic_values, health_analysis_ready
WITH cells AS (
    SELECT 'panel' AS dataset, 3.5 AS z_limit, variable, value FROM panel_analytic_values
    UNION ALL SELECT 'health', 3, 'ghq12_score', ghq12_score FROM health_analysis_ready
    UNION ALL SELECT 'health', 3, 'pgsi_score', pgsi_score FROM health_analysis_ready
), centres AS (
    SELECT dataset, variable, median(value) AS median FROM cells GROUP BY ALL
), spreads AS (
    SELECT dataset, variable, median, median(abs(value - median)) AS mad
    FROM cells JOIN centres USING (dataset, variable) GROUP BY ALL
), counted AS (
    SELECT dataset, variable, median, mad,
        count(*) FILTER (0.6745 * abs(value - median) / mad > z_limit) AS outlier_count,
        100 * outlier_count / count(*) AS outlier_pct
    FROM cells JOIN spreads USING (dataset, variable)
    WHERE mad > 0
    GROUP BY dataset, variable, median, mad
)
SELECT *, (row_number() OVER (PARTITION BY dataset ORDER BY outlier_count DESC, variable))::INT AS outlier_rank
FROM counted

-- uses: panel_analytic_values
WITH boxes AS (
    SELECT variable, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM panel_analytic_values GROUP BY variable
)
SELECT variable, count(*) AS n, q1, median, q3,
    least(q1, min(value) FILTER (value >= low_fence)) AS whisker_low,
    greatest(q3, max(value) FILTER (value <= high_fence)) AS whisker_high,
    count(*) FILTER (value NOT BETWEEN low_fence AND high_fence) AS n_outside
FROM panel_analytic_values JOIN boxes USING (variable)
WHERE value IS NOT NULL
GROUP BY variable, q1, median, q3

-- uses: health_analysis_ready
WITH scores AS (
    SELECT ghq12_score AS score FROM health_analysis_ready WHERE score IS NOT NULL
), grid AS (
    SELECT point_no::INT AS point_no, lowest + (highest - lowest) * (point_no - 1) / 199 AS x, bandwidth
    FROM (SELECT min(score) AS lowest, max(score) AS highest, stddev_samp(score) * count(*) ** -0.2 AS bandwidth FROM scores),
        range(1, 201) AS points(point_no)
    WHERE lowest < highest
), estimates AS (
    SELECT point_no, x, avg(exp(-0.5 * ((x - score) / bandwidth) ** 2)) / bandwidth / sqrt(2 * pi()) AS density, bandwidth
    FROM grid, scores
    GROUP BY point_no, x, bandwidth
)
SELECT * REPLACE (if(density < 1e-300, 0, density) AS density) FROM estimates

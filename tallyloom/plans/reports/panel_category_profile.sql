-- uses: panel_analysis_ready
SELECT measure, dimension, category, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
    median(value) AS median, 100 * count(*) / (SELECT count(*) FROM panel_analysis_ready) AS pct_of_total
FROM (
    SELECT sex, region, country, anxiety_level::DOUBLE AS anxiety_level, mental_health_score, net_monthly_income
    FROM panel_analysis_ready
)
UNPIVOT (value FOR measure IN (anxiety_level, mental_health_score, net_monthly_income))
UNPIVOT (category FOR dimension IN (sex, region, country))
GROUP BY measure, dimension, category

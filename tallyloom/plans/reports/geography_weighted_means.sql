-- uses: panel_analysis_ready
SELECT weighting, geo_level, geography, sex, count(*) AS n, avg(score) AS mean,
    sum(score * weight) FILTER (weight > 0) / sum(weight) FILTER (weight > 0) AS weighted_mean,
    coalesce(sum(weight) FILTER (weight > 0), 0) AS weight_sum,
    count(*) - count(*) FILTER (weight > 0) AS bad_weights
FROM (
    SELECT mental_health_score AS score, sex, country, region,
        individual_crosssectional_weight AS crosssectional, individual_longitudinal_weight AS longitudinal
    FROM panel_analysis_ready
    WHERE score IS NOT NULL AND sex IS NOT NULL AND region IS NOT NULL
)
UNPIVOT INCLUDE NULLS (weight FOR weighting IN (crosssectional, longitudinal))
UNPIVOT (geography FOR geo_level IN (country, region))
GROUP BY weighting, geo_level, geography, sex

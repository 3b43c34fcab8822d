-- uses: health_harmonise
WITH scores AS (
    SELECT * FROM (
        SELECT ghq12_score AS score, sex_harmonised AS sex, age_group_harmonised AS age,
            income_quintile_harmonised AS income, pgsi_3cat AS risk
        FROM health_harmonise
    ) UNPIVOT (category FOR dimension IN (sex, age, income, risk))
    WHERE score IS NOT NULL AND category <> 'missing'
), boxes AS (
    SELECT dimension, category, quantile_cont(score, 0.25) AS q1, median(score) AS median,
        quantile_cont(score, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM scores GROUP BY dimension, category
)
SELECT dimension, category, count(*) AS n, q1, median, q3,
    least(q1, min(score) FILTER (score >= low_fence)) AS whisker_low,
    greatest(q3, max(score) FILTER (score <= high_fence)) AS whisker_high,
    count(*) FILTER (score NOT BETWEEN low_fence AND high_fence) AS n_outside
FROM scores JOIN boxes USING (dimension, category)
GROUP BY dimension, category, q1, median, q3

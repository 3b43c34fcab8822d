-- uses: panel_harmonise
SELECT breakdown, survey_year, category, count(*) AS n, avg(anxiety_level) AS mean, stddev_samp(anxiety_level) AS sd,
    mean - 1.96 * sd / sqrt(n) AS ci_low, mean + 1.96 * sd / sqrt(n) AS ci_high
FROM (
    SELECT survey_year_harmonised AS survey_year, anxiety_level, 'all' AS "all",
        nullif(sex_harmonised, 'missing') AS sex, age_group_harmonised AS age,
        CASE
            WHEN income_quintile_harmonised IN ('1', '2') THEN 'Low income'
            WHEN income_quintile_harmonised = '3' THEN 'Medium income'
            WHEN income_quintile_harmonised IN ('4', '5') THEN 'High income' ELSE 'Missing'
        END AS income
    FROM panel_harmonise
    WHERE anxiety_level IS NOT NULL AND survey_year_harmonised BETWEEN 2019 AND 2023 AND age_group_harmonised <> 'missing'
) UNPIVOT (category FOR breakdown IN ("all", sex, age, income))
GROUP BY breakdown, survey_year, category

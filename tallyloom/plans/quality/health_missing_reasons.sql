-- uses: health_analysis_ready
WITH answers AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM health_analysis_ready)
    UNPIVOT INCLUDE NULLS ((answer, reason) FOR variable IN (
        (sex, sex_label) AS sex, (age_group, age_group_label) AS age_group, (ethnicity, ethnicity_label) AS ethnicity,
        (income_group, income_group_label) AS income_group, (social_class, social_class_label) AS social_class,
        (ghq12_score, ghq12_label) AS ghq12_score, (pgsi_score, pgsi_code_label) AS pgsi_score,
        (online_gambling, online_gambling_label) AS online_gambling, (bmi, bmi_label) AS bmi
    ))
)
SELECT variable, if(answer IS NULL, replace(reason, 'observed', 'no usable value'), 'answered') AS label, count(*) AS n,
    100 * count(*) / (SELECT count(*) FROM health_analysis_ready) AS pct
FROM answers
GROUP BY 1, 2

-- uses: health_analysis_ready
WITH answers(characteristic, answer, label) AS (
    SELECT 'Sex', sex, sex_label FROM health_analysis_ready
    UNION ALL SELECT 'Age group', age_group, age_group_label FROM health_analysis_ready
    UNION ALL SELECT 'Household income group', income_group, income_group_label FROM health_analysis_ready
    UNION ALL SELECT 'Social class', social_class, social_class_label FROM health_analysis_ready
    UNION ALL
    SELECT 'GHQ-12 distress status',
        CASE WHEN ghq12_score >= 4 THEN 'Distressed' WHEN ghq12_score < 4 THEN 'Not distressed' END, ghq12_label
    FROM health_analysis_ready
    UNION ALL
    SELECT 'Problem gambling status',
        CASE problem_gambling WHEN 1 THEN 'Problem gambling' WHEN 0 THEN 'Not problem gambling' END,
        problem_gambling_label
    FROM health_analysis_ready
)
SELECT characteristic, coalesce(answer, 'No data (' || replace(label, 'observed', 'other') || ')') AS category,
    count(*) AS n, 100 * count(*) / (SELECT count(*) FROM health_survey) AS pct
FROM answers
GROUP BY 1, 2

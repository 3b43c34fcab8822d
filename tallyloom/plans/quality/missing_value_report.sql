-- uses: panel_analysis_ready, health_analysis_ready
WITH counts AS (
    SELECT 'panel' AS dataset, * FROM (
        UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) AS '\0' FROM panel_analysis_ready)
        ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME variable VALUE filled
    )
    UNION ALL
    SELECT 'health', * FROM (
        UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) AS '\0' FROM health_analysis_ready)
        ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME variable VALUE filled
    )
)
SELECT dataset, variable,
    CASE
        WHEN ends_with(variable, '_label') THEN 'label'
        WHEN dataset = 'panel' THEN if(variable IN ('survey_wave', 'sex', 'region', 'country'), 'categorical', 'numeric')
        WHEN variable IN ('participant_id', 'survey_year', 'ghq12_score', 'pgsi_score', 'problem_gambling', 'bmi')
            THEN 'numeric'
        ELSE 'categorical'
    END AS kind,
    n_rows, n_rows - filled AS missing_count, 100 * (n_rows - filled) / nullif(n_rows, 0) AS missing_pct,
    (row_number() OVER (PARTITION BY dataset ORDER BY filled, variable))::INT AS missing_rank
FROM counts

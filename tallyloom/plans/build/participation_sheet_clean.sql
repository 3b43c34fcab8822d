WITH lines AS (
    SELECT release_id, row_no,
        regexp_replace(regexp_replace(group_label, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ' +', ' ', 'g')
            AS group_clean,
        if(isnan(COLUMNS('^pct_.*|.*_n$')), NULL, COLUMNS('^pct_.*|.*_n$')) AS '\0'
    FROM sheet_participation
)
SELECT release_id, row_no, group_clean,
    CASE
        WHEN group_clean IN ('All males', 'All females') THEN 'sex'
        WHEN starts_with(group_clean, 'All ') THEN 'all'
        WHEN regexp_matches(group_clean, '^(Males|Females) ') THEN 'sex_age'
        WHEN regexp_matches(group_clean, '^[0-9]') THEN 'age'
        ELSE 'other'
    END AS group_type,
    CASE WHEN group_type IN ('sex', 'sex_age') THEN if(regexp_matches(group_clean, '^(All f|F)'), 'female', 'male') END
        AS sex,
    nullif(regexp_extract(group_clean, '[0-9]+ to [0-9]+|[0-9]+ plus'), '') AS age_group,
    pct_all, pct_no_lottery, unweighted_n, weighted_n, 2023 AS survey_year
FROM lines
WHERE coalesce(pct_all, pct_no_lottery, unweighted_n, weighted_n) IS NOT NULL

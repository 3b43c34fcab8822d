-- uses: typed_answers
SELECT seriala, sex_clean, age_band, online_flag,
    CASE
        WHEN lower(remarks) NOT IN (
            '', 'na', 'n/a', '-', '--', 'none', 'null', 'nan', 'don''t know', 'dont know', 'refused', 'dk'
        ) THEN lower(remarks)
    END AS remarks_lower,
    CASE WHEN lower(remarks) NOT IN ('', 'none', 'nan', 'na', 'n/a') THEN remarks END AS remarks_tidy
FROM typed_answers

-- uses: reasons_sheet_clean
SELECT release_id, row_no, 'Male' AS sex, reason, pct_male AS pct FROM reasons_sheet_clean
UNION ALL
SELECT release_id, row_no, 'Female', reason, pct_female FROM reasons_sheet_clean

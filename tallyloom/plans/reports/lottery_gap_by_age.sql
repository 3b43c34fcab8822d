-- uses: participation_harmonise
SELECT release_id, row_no, age_group,
    (row_number() OVER (PARTITION BY release_id ORDER BY regexp_extract(age_group, '[0-9]+')::DOUBLE, row_no))::INT
        AS age_order,
    share_all - share_no_lottery AS abs_diff, (share_all - share_no_lottery) / nullif(share_all, 0) AS rel_diff
FROM participation_sheet_clean JOIN participation_harmonise USING (release_id, row_no, group_type)
WHERE group_type = 'age' AND age_group IS NOT NULL

-- uses: participation_harmonise
SELECT dimension, category, measure, count(*) AS n, avg(share) AS mean_share, min(share) AS min_share,
    max(share) AS max_share
FROM (
    SELECT sex_harmonised AS sex, nullif(age_group_harmonised, 'missing') AS age, share_all, share_no_lottery
    FROM participation_harmonise
)
UNPIVOT (category FOR dimension IN (sex, age))
UNPIVOT INCLUDE NULLS (share FOR measure IN (share_all, share_no_lottery))
GROUP BY ALL

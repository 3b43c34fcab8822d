-- uses: panel_records
SELECT waves.wave, term, count(DISTINCT record_no) AS n_records, count(DISTINCT pidp) AS n_people, n_records > 0 AS found
FROM unnest(['K', 'L', 'N']) AS waves(wave)
CROSS JOIN unnest(['proxy', 'interpreter', 'callback', 'telephone', 'tablet']) AS terms(term)
LEFT JOIN (
    SELECT wave, pidp, record_no, unnest(list_distinct(regexp_extract_all(ivnotes, '[\pL\p{Nd}_]+'))) AS word
    FROM panel_records
) AS words ON words.wave = waves.wave AND word = term
GROUP BY waves.wave, term

-- uses: panel_model_ready
SELECT * FROM panel_model_ready
WHERE pidp IN (
    SELECT pidp FROM panel_wave_k INTERSECT SELECT pidp FROM panel_wave_l INTERSECT SELECT pidp FROM panel_wave_n
)
QUALIFY row_number() OVER (PARTITION BY pidp, wave ORDER BY record_no) = 1

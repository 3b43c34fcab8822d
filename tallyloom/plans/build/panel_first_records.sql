-- uses: panel_records
SELECT * FROM panel_records
QUALIFY row_number() OVER (PARTITION BY pidp, wave ORDER BY record_no) = 1

WITH @pending,
taken AS (SELECT * FROM pending WHERE enabled),
@clean_files
SELECT tenant, file_id, verdict, exported_rows, exported_tonnes FROM file_outcomes

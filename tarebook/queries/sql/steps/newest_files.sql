@pending,
taken AS (SELECT * FROM pending WHERE enabled AND newest_rank = 1),
@clean_files,
statuses AS (
    SELECT tenant, file_format, file_id, coalesce(exported_rows, 0) AS exported_rows,
        if(enabled, coalesce(file_status, 'no_data'), 'disabled') AS status
    FROM tenants LEFT JOIN file_outcomes USING (tenant)
)

pending AS (
    SELECT tenant, enabled, file_id, folder, file_name, modified_at, file_bytes,
        row_number() OVER (PARTITION BY tenant ORDER BY modified_at DESC, file_path, file_id)::INT AS newest_rank
    FROM (SELECT *, rtrim(source_container, '/') || '/' AS folder FROM tenants)
    JOIN (
        SELECT *, regexp_extract(file_path, '(?s).*/') AS folder, string_split(file_path, '/')[-1] AS file_name
        FROM inbox_files
    ) USING (folder)
    WHERE lower(file_name) LIKE '%.csv'
)

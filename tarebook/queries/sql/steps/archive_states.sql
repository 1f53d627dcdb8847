archive_states AS (
    SELECT tenant, pending.file_id, folder || 'history/' || file_name AS archive_path, archived.file_id AS archived_file_id,
        CASE
            WHEN archived.file_id IS NULL THEN 'new'
            WHEN archived.file_bytes = pending.file_bytes THEN 'already_archived'
            ELSE 'name_reused'
        END AS state
    FROM pending LEFT JOIN inbox_files AS archived ON archived.file_path = folder || 'history/' || file_name
)

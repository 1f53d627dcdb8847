WITH @newest_files, @header_findings, @archive_states,
consumed AS (SELECT pending.* FROM pending JOIN statuses USING (tenant, file_id) WHERE status = 'success'),
waiting AS (SELECT * FROM pending ANTI JOIN consumed USING (tenant, file_id))
SELECT waiting.tenant, waiting.file_id, waiting.file_name, 'pending' AS state,
    waiting.enabled AND waiting.newest_rank = min(waiting.newest_rank) OVER (PARTITION BY waiting.tenant) AS is_next,
    CASE
        WHEN consumed.file_id IS NULL THEN archive_states.state
        WHEN consumed.file_bytes = waiting.file_bytes THEN 'already_archived'
        ELSE 'name_reused'
    END AS archive_state,
    coalesce(findings, 0) AS header_findings
FROM waiting
JOIN archive_states USING (tenant, file_id)
LEFT JOIN (SELECT tenant, file_id, count(*) AS findings FROM header_findings GROUP BY ALL) USING (tenant, file_id)
LEFT JOIN consumed ON consumed.tenant = waiting.tenant AND consumed.file_name = waiting.file_name
UNION ALL
SELECT tenant, file_id, file_name, 'consumed', false, NULL, 0 FROM consumed
UNION ALL
SELECT tenant, archived.file_id, file_name, if(consumed.file_id IS NULL, 'archived', 'replaced'), false, NULL, 0
FROM (
    SELECT tenant, file_id, string_split(file_path, '/')[-1] AS file_name
    FROM tenants JOIN inbox_files ON regexp_extract(file_path, '(?s).*/') = rtrim(source_container, '/') || '/history/'
    WHERE lower(file_path) LIKE '%.csv'
) AS archived LEFT JOIN consumed USING (tenant, file_name)

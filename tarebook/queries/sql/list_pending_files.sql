WITH @pending
SELECT tenant, file_id, file_name, modified_at, octet_length(file_bytes) AS size_bytes, newest_rank,
    enabled AND newest_rank = 1 AS is_next
FROM pending

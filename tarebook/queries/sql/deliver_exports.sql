WITH @clean_backlog, @export_lines,
files AS (
    SELECT tenant, drop_id, modified_at, is_csv,
        'tapahtumat_' || strftime(timezone('Europe/Helsinki', timezone('UTC', modified_at)), '%Y-%m-%d_%H%M')
            || '.' || lower(file_format) AS export_name,
        if(lower(file_encoding) IN ('iso-8859-1', 'windows-1252'), lower(file_encoding), 'utf-8') AS charset,
        count(*) AS lines, sum(strlen(line)) AS utf8_bytes, sum(length(line)) AS characters
    FROM export_lines JOIN accepted USING (drop_id, tenant) JOIN tenants USING (tenant)
    GROUP BY ALL
)
SELECT tenant, export_name, drop_id, count(*) OVER (PARTITION BY tenant, export_name) - 1 AS overwritten,
    lines - 1 AS exported_rows, charset,
    if(is_csv, 'text/csv', 'application/octet-stream') || '; charset=' || charset AS content_type,
    (if(charset = 'utf-8', utf8_bytes, characters) + if(is_csv, lines, lines - 1))::BIGINT AS size_bytes
FROM files
QUALIFY row_number() OVER (PARTITION BY tenant, export_name ORDER BY modified_at DESC, drop_id DESC) = 1

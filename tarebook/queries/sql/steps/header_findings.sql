headed AS (SELECT tenant, file_id, header_names FROM pending JOIN csv_headers USING (file_id)),
listed AS (SELECT tenant, file_id, unnest(header_names) AS source_name FROM headed),
header_findings AS (
    SELECT tenant, file_id, 'no_header' AS finding, '' AS column_name, 'error' AS severity
    FROM pending ANTI JOIN csv_headers USING (file_id)
    UNION ALL
    SELECT tenant, file_id, if(origin = 'extra', 'missing_extra', 'missing_base'), source_name,
        if(origin = 'extra', 'warning', 'error')
    FROM headed JOIN layouts USING (tenant) WHERE NOT list_contains(header_names, source_name)
    UNION ALL
    SELECT DISTINCT tenant, file_id, 'unmapped', source_name, 'info'
    FROM listed ANTI JOIN layouts USING (tenant, source_name)
    UNION ALL
    SELECT tenant, file_id, 'repeated', source_name, 'warning' FROM listed GROUP BY ALL HAVING count(*) > 1
)

WITH @pending,
taken AS (SELECT * FROM pending WHERE enabled),
@clean_files,
faults AS (
    SELECT drop_id, 'missing_column' AS reason,
        unnest(list_filter(wanted, lambda name: NOT list_contains(header_names, name))) AS source_name,
        NULL::VARCHAR AS offending_value, NULL::BIGINT AS offending_records, NULL::BIGINT AS first_row_no
    FROM (SELECT *, (SELECT list(source_name) FROM base) AS wanted FROM drops)
    UNION ALL
    SELECT drop_id, 'foreign_group', 'PARConcern', as_integer::VARCHAR, count(*), min(row_no)
    FROM cells JOIN drops USING (drop_id) JOIN tenants USING (tenant)
    WHERE raw_name = 'parconcern' AND list_contains(header_names, 'PARConcern')
        AND NOT coalesce(list_contains(konserni, as_integer), false)
    GROUP BY ALL
    UNION ALL
    SELECT drop_id, reason, source_name, raw_value, count(*), min(row_no) FROM bad_values GROUP BY ALL
)
SELECT tenant, file_id, verdict, reason, source_name, offending_value, offending_records AS records, first_row_no
FROM file_outcomes JOIN faults USING (drop_id)
WHERE verdict IN ('missing_column', 'foreign_group', 'bad_value')
UNION ALL
SELECT tenant, file_id, verdict, verdict, NULL, NULL, NULL, NULL
FROM file_outcomes WHERE verdict IN ('malformed', 'no_data', 'bad_config', 'empty')

-- The verdict on each drop, and the rows that the accepted ones keep.
@cells,
@typed_rows,
@layouts,
@bad_values,
unique_rows AS (
    SELECT * FROM typed_rows
    WHERE tapahtumaid IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY drop_id, tapahtumaid) = 1
),
misconfigured AS (
    SELECT tenant FROM tenants WHERE lower(file_format) NOT IN ('csv', 'json')
    UNION
    SELECT tenant FROM layouts LEFT JOIN base USING (source_name)
    WHERE name_clash OR layouts.output_name != base.output_name
),
foreign_rows AS (
    SELECT drop_id FROM typed_rows JOIN tenants USING (tenant)
    WHERE NOT coalesce(list_contains(konserni, more.group_no), false)
),
verdicts AS MATERIALIZED (
    SELECT drop_id, tenant, modified_at, coalesce(record_count, 0) AS records,
        CASE
            WHEN enabled IS NOT TRUE THEN 'skipped'
            WHEN malformed THEN 'malformed'
            WHEN record_count IS NULL THEN 'no_data'
            WHEN tenant IN (SELECT tenant FROM misconfigured) THEN 'bad_config'
            WHEN NOT list_has_all(header_names, (SELECT list(source_name) FROM base)) THEN 'missing_column'
            WHEN drop_id IN (SELECT drop_id FROM foreign_rows) THEN 'foreign_group'
            WHEN drop_id IN (SELECT drop_id FROM bad_values) THEN 'bad_value'
            WHEN drop_id NOT IN (SELECT drop_id FROM unique_rows) THEN 'empty'
            ELSE 'accepted'
        END AS verdict
    FROM drops
    LEFT JOIN tenants USING (tenant)
    LEFT JOIN (SELECT drop_id, count(*) AS record_count FROM records GROUP BY ALL) USING (drop_id)
),
accepted AS (SELECT drop_id, tenant, modified_at FROM verdicts WHERE verdict = 'accepted'),
clean_rows AS MATERIALIZED (SELECT * FROM unique_rows SEMI JOIN accepted USING (drop_id)),
storable_rows AS (SELECT * EXCLUDE (row_no) FROM clean_rows WHERE paino IS DISTINCT FROM 0)

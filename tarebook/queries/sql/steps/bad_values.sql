checks AS (
    SELECT drop_id, tenant, source_name, dtype, decimals, max_length, true AS is_base
    FROM (SELECT drop_id, tenant, unnest((SELECT list(base) FROM base), recursive := true) FROM drops)
    UNION ALL
    SELECT drop_id, tenant, source_name, dtype, decimals, NULL, false
    FROM drops JOIN extras USING (tenant)
    WHERE list_contains(header_names, source_name)
),
known_sources AS (
    SELECT source_name, lower(source_name) AS raw_name
    FROM (SELECT source_name FROM base UNION SELECT unnest(['TAPAuto', 'TAPAstiat', 'TAPMatka']))
),
bad_values AS (
    SELECT DISTINCT drop_id, row_no, source_name,
        CASE
            WHEN dtype LIKE 'int%' THEN if(as_integer IS NULL, 'bad_integer', NULL)
            WHEN as_text IS NULL THEN NULL
            WHEN dtype LIKE 'float%'
                THEN if(as_number IS NULL OR abs(as_number * pow(10, decimals)) >= 1e16, 'bad_number', NULL)
            WHEN NOT is_base THEN NULL
            WHEN source_name = 'TAPPvm' THEN if(as_date IS NULL, 'bad_date', NULL)
            WHEN source_name = 'TAPKlo' THEN if(as_time IS NULL AND NOT lacks_time, 'bad_time', NULL)
            WHEN length(as_text) > max_length THEN 'too_long'
        END AS reason,
        tenant, raw AS raw_value
    FROM checks
    JOIN (SELECT drop_id, row_no FROM records WHERE row_no > 1) USING (drop_id)
    LEFT JOIN known_sources USING (source_name)
    LEFT JOIN cells USING (drop_id, row_no, raw_name)
    WHERE reason IS NOT NULL
)

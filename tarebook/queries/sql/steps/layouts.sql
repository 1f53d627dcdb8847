extras AS (
    SELECT tenant, position, extra.source_name, extra.output_name, extra.dtype,
        CASE WHEN extra.decimals BETWEEN 0 AND 15 THEN extra.decimals END AS decimals
    FROM (SELECT tenant, unnest(extra_columns) AS extra, generate_subscripts(extra_columns, 1) AS position FROM tenants)
),
layout_entries AS (
    SELECT tenant, ordinal AS position, source_name, output_name, dtype, decimals, max_length, 'base' AS origin
    FROM (SELECT tenant, unnest((SELECT list(base) FROM base), recursive := true) FROM tenants)
    ANTI JOIN extras USING (tenant, source_name)
    UNION ALL
    SELECT *, NULL, if(source_name IN (SELECT source_name FROM base), 'override', 'extra') FROM extras
),
layouts AS (
    SELECT tenant, source_name,
        row_number() OVER (PARTITION BY tenant ORDER BY origin != 'base', position)::INT AS ordinal,
        origin, output_name, dtype, decimals, max_length,
        NOT list_contains(coalesce(exclude_columns, []), output_name) AS exported,
        count(*) OVER (PARTITION BY tenant, output_name) > 1 AS name_clash
    FROM layout_entries JOIN tenants USING (tenant)
)

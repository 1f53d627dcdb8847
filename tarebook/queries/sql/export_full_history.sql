WITH headers AS (
    SELECT tenant,
        array_to_string([name FOR name IN names IF NOT list_contains(coalesce(exclude_columns, []), name)], ';')
            AS header
    FROM (SELECT *, (SELECT list(output_name ORDER BY ordinal) FROM base_columns) AS names FROM tenants WHERE enabled)
),
cut AS (
    SELECT *, ((row_number() OVER (PARTITION BY tenant ORDER BY id) - 1) // 500 + 1)::INT AS piece_no
    FROM weighing_history
)
SELECT tenant, piece_no, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id,
    coalesce(sum(paino), 0)::DOUBLE AS tonnes, header
FROM cut JOIN headers USING (tenant)
GROUP BY ALL

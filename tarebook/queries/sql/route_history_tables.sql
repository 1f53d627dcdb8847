WITH routed AS (
    SELECT tenant, replace(replace(tenant, '-', '_'), ' ', '_') AS table_name, count(id) AS stored_rows
    FROM tenants FULL JOIN weighing_history USING (tenant) GROUP BY ALL
)
SELECT tenant, table_name, table_name || '_stg' AS staging_name, stored_rows,
    count(*) OVER same_table AS sharing_tenants, (sum(stored_rows) OVER same_table)::BIGINT AS table_rows,
    sharing_tenants > 1 AS collides
FROM routed WINDOW same_table AS (PARTITION BY table_name)

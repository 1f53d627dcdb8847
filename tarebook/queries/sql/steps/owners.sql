owners AS (
    SELECT group_no, count(DISTINCT tenant) AS owner_count, min(tenant) AS first_owner
    FROM (SELECT tenant, unnest(konserni) AS group_no FROM tenants) GROUP BY ALL
)

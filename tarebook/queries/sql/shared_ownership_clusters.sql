WITH RECURSIVE claims AS (SELECT DISTINCT tenant, unnest(konserni) AS group_no FROM tenants),
reached(tenant, other) AS (
    SELECT tenant, tenant FROM tenants
    UNION
    SELECT reached.tenant, theirs.tenant
    FROM reached JOIN claims AS own ON own.tenant = reached.other JOIN claims AS theirs USING (group_no)
),
clusters AS (SELECT tenant, min(other) AS cluster_name, count(*) AS members FROM reached GROUP BY ALL),
numbers AS (
    SELECT cluster_name, count(DISTINCT group_no) AS group_numbers
    FROM clusters LEFT JOIN claims USING (tenant) GROUP BY ALL
),
events AS (
    SELECT cluster_name, tapahtumaid, paino FROM weighing_history JOIN clusters USING (tenant)
    QUALIFY row_number() OVER (PARTITION BY cluster_name, tapahtumaid ORDER BY tenant) = 1
)
SELECT tenant, cluster_name, members, group_numbers,
    count(tapahtumaid) AS cluster_events, coalesce(sum(paino), 0)::DOUBLE AS cluster_tonnes
FROM clusters JOIN numbers USING (cluster_name) LEFT JOIN events USING (cluster_name)
GROUP BY ALL

SELECT tapahtumaid, count(*) AS tenant_count, min(tenant) AS first_tenant, max(tenant) AS last_tenant,
    coalesce(sum(paino) FILTER (place > 1), 0)::DOUBLE AS surplus_tonnes,
    count(DISTINCT (pvm, paino, ewckoodi)) = 1 AS consistent
FROM (SELECT *, row_number() OVER (PARTITION BY tapahtumaid ORDER BY tenant) AS place FROM weighing_history)
GROUP BY ALL HAVING tenant_count > 1

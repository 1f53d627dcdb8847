-- Both hazard classes for each tenant of `weighings`.
reported AS (
    SELECT {'tenant': tenant, 'hazardous': coalesce(contains(ewckoodi, '*'), false)} AS group_key, * FROM weighings
    UNION ALL BY NAME
    SELECT DISTINCT {'tenant': tenant, 'hazardous': unnest([false, true])} AS group_key FROM weighings
),
@figures,
tenant_report AS (
    SELECT * FROM figures
    JOIN (SELECT tenant, min(pvm) || ' - ' || max(pvm) AS reporting_period FROM weighings GROUP BY ALL) USING (tenant)
)

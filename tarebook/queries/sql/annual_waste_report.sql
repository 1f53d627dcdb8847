WITH dated AS (SELECT *, year(pvm)::INT AS report_year FROM weighing_history),
reported AS (
    SELECT struct_pack(tenant, report_year, hazardous := coalesce(contains(ewckoodi, '*'), false)) AS group_key, *
    FROM dated
    UNION ALL BY NAME
    SELECT DISTINCT struct_pack(tenant, report_year, hazardous := unnest([false, true])) AS group_key FROM dated
),
@figures,
periods AS (SELECT tenant, report_year, min(pvm) || ' - ' || max(pvm) AS reporting_period FROM dated GROUP BY ALL),
comparatives AS (
    SELECT tenant, report_year + 1 AS report_year, hazardous,
        non_recycled AS prior_non_recycled, non_recycled_pct AS prior_non_recycled_pct
    FROM figures
)
SELECT * FROM figures
LEFT JOIN periods USING (tenant, report_year)
LEFT JOIN comparatives USING (tenant, report_year, hazardous)

WITH @clean_backlog, @merged,
both_states AS (SELECT *, false AS later FROM weighing_history UNION ALL BY NAME SELECT *, true AS later FROM merged),
reported AS (
    SELECT struct_pack(
        tenant, report_year := year(pvm)::INT, hazardous := coalesce(contains(ewckoodi, '*'), false), later
    ) AS group_key, *
    FROM both_states
),
@figures,
compared AS (
    SELECT tenant, report_year, hazardous,
        coalesce(max(recovery) FILTER (NOT later), 0) AS recovery_before,
        coalesce(max(recovery) FILTER (later), 0) AS recovery_after,
        coalesce(max(disposal) FILTER (NOT later), 0) AS disposal_before,
        coalesce(max(disposal) FILTER (later), 0) AS disposal_after,
        coalesce(max(non_recycled) FILTER (NOT later), 0) AS non_recycled_before,
        coalesce(max(non_recycled) FILTER (later), 0) AS non_recycled_after
    FROM figures SEMI JOIN (SELECT tenant, year(pvm) AS report_year FROM weighing_history) USING (tenant, report_year)
    GROUP BY ALL
)
SELECT * FROM compared
WHERE recovery_before != recovery_after OR disposal_before != disposal_after
    OR non_recycled_before != non_recycled_after

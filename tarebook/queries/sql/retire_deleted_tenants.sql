SELECT tenant, enabled IS NULL AS deleted,
    count(*) FILTER (enabled IS NOT NULL) AS live_rows, count(*) FILTER (enabled IS NULL) AS retired_rows,
    coalesce(sum(paino) FILTER (enabled IS NOT NULL), 0)::DOUBLE AS live_tonnes,
    coalesce(sum(paino) FILTER (enabled IS NULL), 0)::DOUBLE AS retired_tonnes
FROM weighing_history LEFT JOIN tenants USING (tenant)
GROUP BY ALL

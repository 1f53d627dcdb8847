WITH @backlog, @cells, @typed_rows,
arrivals AS (
    SELECT tenant, (modified_at::DATE - pvm)::INT AS lag
    FROM typed_rows ANTI JOIN weighing_history USING (tenant, tapahtumaid)
    WHERE tapahtumaid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant, tapahtumaid ORDER BY modified_at, drop_id, row_no) = 1
)
SELECT tenant, count(*) AS new_events, count(*) - count(lag) AS undated, count(*) FILTER (lag < 0) AS future_dated,
    count(*) FILTER (lag > 30) AS over_30_days,
    list(lag ORDER BY lag NULLS LAST)[(count(lag) * 50 + 99) // 100] AS median_lag,
    list(lag ORDER BY lag NULLS LAST)[(count(lag) * 95 + 99) // 100] AS p95_lag,
    max(lag) AS max_lag
FROM arrivals GROUP BY tenant

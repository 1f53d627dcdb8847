WITH @weighing_terms,
months AS (
    SELECT tenant,
        unnest(generate_series(date_trunc('month', min(pvm)), max(pvm), INTERVAL 1 MONTH))::DATE AS month_start
    FROM terms GROUP BY tenant
),
sums AS (
    SELECT months.tenant, month_start, coalesce(sum(w), 0) AS weight, coalesce(sum(m * w), 0) AS material
    FROM months LEFT JOIN terms ON terms.tenant = months.tenant AND date_trunc('month', pvm) = month_start
    GROUP BY ALL
)
SELECT tenant, month_start, weight::DOUBLE AS tonnes, material::DOUBLE AS recycled,
    sum(weight) OVER (PARTITION BY tenant, year(month_start) ORDER BY month_start)::DOUBLE AS year_to_date_tonnes,
    (sum(weight) OVER last_twelve)::DOUBLE AS trailing_tonnes,
    100 * sum(material) OVER last_twelve / nullif(trailing_tonnes, 0) AS trailing_recycling_pct
FROM sums WINDOW last_twelve AS (PARTITION BY tenant ORDER BY month_start ROWS 11 PRECEDING)

WITH sums AS (
    SELECT tenant, year(pvm)::INT AS report_year, sum(paino)::DOUBLE AS tonnes,
        sum((paino * 1000::HUGEINT)::HUGEINT) AS weight,
        sum((paino * 1000::HUGEINT)::HUGEINT * (materiaalihyotyaste * 100)::HUGEINT) AS weighted
    FROM weighing_history WHERE pvm IS NOT NULL AND materiaalihyotyaste IS NOT NULL AND paino > 0
    GROUP BY ALL
),
rates AS (
    SELECT *, abs(weighted) // weight AS whole,
        sign(weighted) * (whole + (2 * (abs(weighted) % weight) + whole % 2 > weight)::INT) AS hundredths
    FROM sums
)
SELECT tenant, report_year, tonnes, hundredths / 100 AS recycling_pct,
    count(*) OVER (PARTITION BY report_year) AS peers,
    rank() OVER (PARTITION BY report_year ORDER BY hundredths DESC) AS recycling_rank,
    median(hundredths::DOUBLE) OVER (PARTITION BY report_year) / 100 AS peer_median_pct
FROM rates

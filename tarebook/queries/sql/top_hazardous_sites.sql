WITH sites AS (
    SELECT tenant, year(pvm)::INT AS report_year, tyhjennyskohde, count(*) AS weighings, sum(paino) AS weight
    FROM weighing_history
    WHERE contains(ewckoodi, '*') AND pvm IS NOT NULL AND paino IS NOT NULL AND tyhjennyskohde IS NOT NULL
    GROUP BY ALL HAVING weight > 0
)
SELECT tenant, report_year,
    row_number() OVER (PARTITION BY tenant, report_year ORDER BY weight DESC, tyhjennyskohde)::INT AS site_rank,
    tyhjennyskohde, weighings, weight::DOUBLE AS tonnes,
    100 * weight / sum(weight) OVER (PARTITION BY tenant, report_year) AS share_pct
FROM sites QUALIFY site_rank <= 5

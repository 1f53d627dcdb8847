WITH kept AS (
    SELECT *, year(pvm)::INT AS report_year FROM weighing_history
    QUALIFY row_number() OVER (PARTITION BY tapahtumaid ORDER BY tenant) = 1
),
counted AS (
    SELECT *,
        count(vastaanottopaikka) OVER (PARTITION BY vopkoodi, kasittelytapa, report_year, vastaanottopaikka) AS uses
    FROM kept
)
SELECT vopkoodi, kasittelytapa, report_year,
    first(vastaanottopaikka ORDER BY uses DESC, vastaanottopaikka) AS site_name,
    count(*) AS weighings, count(DISTINCT tenant) AS tenant_count, coalesce(sum(paino), 0)::DOUBLE AS tonnes,
    coalesce(sum(paino) FILTER (contains(ewckoodi, '*')), 0)::DOUBLE AS hazardous_tonnes,
    coalesce(sum(paino) FILTER (tuoteryhma IN ('AS', 'KAA', 'VI')), 0)::DOUBLE AS disposal_tonnes
FROM counted GROUP BY ALL

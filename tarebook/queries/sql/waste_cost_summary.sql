WITH @clean_backlog,
newest AS (
    SELECT * FROM clean_rows
    QUALIFY row_number() OVER (PARTITION BY tenant, tapahtumaid ORDER BY modified_at DESC, drop_id DESC) = 1
)
SELECT tenant, maksaja, date_trunc('quarter', pvm)::DATE AS quarter_start,
    count(*) AS events, count(*) - count(yhteensa) AS unpriced_events,
    coalesce(sum(yhteensa), 0)::DOUBLE AS total_charge,
    coalesce(sum(yhteensa) FILTER (paino = 0), 0)::DOUBLE AS service_charge,
    coalesce(sum(yhteensa) FILTER (yhteensa < 0), 0)::DOUBLE AS credits,
    coalesce(sum(jkmaksu), 0)::DOUBLE AS treatment_fees, coalesce(sum(paino), 0)::DOUBLE AS tonnes,
    CASE WHEN tonnes > 0 THEN total_charge / tonnes END AS charge_per_tonne
FROM newest GROUP BY tenant, maksaja, quarter_start

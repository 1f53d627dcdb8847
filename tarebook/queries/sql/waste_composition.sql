WITH coded AS (
    SELECT *, translate(ewckoodi, ' *', '') AS digits, if(regexp_full_match(digits, '[0-9]{6}'), digits, NULL) AS code
    FROM weighing_history
),
totalled AS (
    SELECT *, coalesce(sum(paino) OVER (PARTITION BY tenant, code), 0) AS code_tonnes,
        sum(paino) OVER (PARTITION BY tenant) AS tenant_tonnes
    FROM coded
)
SELECT tenant, coalesce(code[:2], 'unknown') AS chapter, count(*) AS weighings, count(DISTINCT code) AS codes,
    coalesce(sum(paino), 0)::DOUBLE AS tonnes,
    coalesce(sum(paino) FILTER (contains(ewckoodi, '*')), 0)::DOUBLE AS hazardous_tonnes,
    100 * coalesce(sum(paino), 0) / nullif(max(tenant_tonnes), 0) AS share_pct,
    first(code ORDER BY code_tonnes DESC, code) AS top_code
FROM totalled GROUP BY ALL

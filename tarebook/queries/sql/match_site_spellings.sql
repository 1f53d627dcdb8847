WITH RECURSIVE names AS MATERIALIZED (
    SELECT tenant, osoite, tyhjennyskohde, count(*) AS weighings,
        regexp_replace(trim(lower(tyhjennyskohde), ' '), ' +', ' ', 'g') AS form
    FROM weighing_history WHERE osoite IS NOT NULL AND tyhjennyskohde IS NOT NULL GROUP BY ALL
),
matches AS MATERIALIZED (
    SELECT tenant, osoite, a.tyhjennyskohde AS other, b.tyhjennyskohde AS further
    FROM names AS a JOIN names AS b USING (tenant, osoite)
    WHERE a.form = b.form OR list_bool_or([
        a.form[:i] = b.form[:i]
        AND (a.form[i + 2:] = b.form[i + 2:] OR a.form[i + 1:] = b.form[i + 2:] OR a.form[i + 2:] = b.form[i + 1:])
        FOR i IN range(least(length(a.form), length(b.form)) + 1)
    ])
),
reached(tenant, osoite, name, other) AS (
    SELECT tenant, osoite, tyhjennyskohde, tyhjennyskohde FROM names
    UNION
    SELECT tenant, osoite, name, further FROM reached JOIN matches USING (tenant, osoite, other)
)
SELECT tenant, osoite, name AS tyhjennyskohde, max(weighings) FILTER (other = name) AS weighings,
    first(other ORDER BY weighings DESC, other) AS canonical_name, count(*) AS spellings,
    sum(weighings)::BIGINT AS site_weighings
FROM reached JOIN (SELECT tenant, osoite, tyhjennyskohde AS other, weighings FROM names) USING (tenant, osoite, other)
GROUP BY tenant, osoite, name

WITH @clean_backlog, @merged,
contents AS (SELECT *, row(*COLUMNS(* EXCLUDE (drop_id, modified_at, more))) AS content FROM versions),
changes AS (
    SELECT * FROM contents
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY tenant, tapahtumaid ORDER BY modified_at NULLS FIRST, drop_id)
)
SELECT tenant, tapahtumaid, (row_number() OVER in_order)::INT AS version_no, drop_id, modified_at AS valid_from,
    lead(modified_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current,
    pvm, tuoteryhma, ewckoodi, paino, materiaalihyotyaste, energiahyotyaste
FROM changes
WINDOW in_order AS (PARTITION BY tenant, tapahtumaid ORDER BY modified_at NULLS FIRST, drop_id)

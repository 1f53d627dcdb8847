-- The history after all storable rows are loaded.
versions AS (SELECT * FROM storable_rows UNION ALL BY NAME SELECT * EXCLUDE (id) FROM weighing_history),
merged AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY tenant, tapahtumaid ORDER BY modified_at DESC NULLS LAST, drop_id DESC) = 1
)

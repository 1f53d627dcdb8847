WITH @clean_backlog, @merged,
newest AS (
    SELECT * FROM clean_rows
    QUALIFY row_number() OVER (PARTITION BY tenant, tapahtumaid ORDER BY modified_at DESC, drop_id DESC) = 1
)
SELECT tenant, tapahtumaid, newest.drop_id AS zeroed_drop_id, newest.modified_at AS zeroed_at,
    merged.drop_id AS stale_drop_id, merged.paino AS stale_paino, merged.pvm AS stale_pvm
FROM newest JOIN merged USING (tenant, tapahtumaid)
WHERE newest.paino = 0

-- The `loaded` rows with their surrogate ids: the stored one, or the next free ones in key order.
with_ids AS (
    SELECT tenant,
        coalesce(
            id,
            coalesce(max(id) OVER (PARTITION BY tenant), 0)
                + row_number() OVER (PARTITION BY tenant, id IS NULL ORDER BY tapahtumaid)
        ) AS id,
        loaded.* EXCLUDE (tenant)
    FROM loaded LEFT JOIN weighing_history USING (tenant, tapahtumaid)
)

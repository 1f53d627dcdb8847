-- The history after each tenant's newest accepted drop is merged.
newest_drops AS (
    SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY tenant ORDER BY modified_at DESC, drop_id DESC) = 1
),
batches AS (SELECT * EXCLUDE (drop_id, modified_at, more) FROM storable_rows SEMI JOIN newest_drops USING (drop_id)),
upserted AS (
    SELECT batches.*, if(id IS NULL, 'inserted', 'updated') AS action
    FROM batches LEFT JOIN weighing_history USING (tenant, tapahtumaid)
    UNION ALL BY NAME
    SELECT * EXCLUDE (id), 'kept' AS action FROM weighing_history ANTI JOIN batches USING (tenant, tapahtumaid)
)

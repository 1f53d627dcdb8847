WITH @clean_backlog, @newest_batches,
loaded AS (SELECT * FROM upserted),
@with_ids
SELECT * FROM with_ids

WITH @newest_files, @merged,
loaded AS (SELECT * EXCLUDE (drop_id, modified_at, more) FROM merged),
@with_ids
SELECT * FROM with_ids

WITH @clean_backlog, @merged,
loaded AS (SELECT * EXCLUDE (drop_id, modified_at, more), drop_id FROM merged),
@with_ids
SELECT * FROM with_ids

WITH @clean_backlog, @merged
SELECT * EXCLUDE (drop_id, modified_at, more), drop_id FROM merged

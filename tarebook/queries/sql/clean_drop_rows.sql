WITH @clean_backlog
SELECT * EXCLUDE (modified_at, more) FROM clean_rows

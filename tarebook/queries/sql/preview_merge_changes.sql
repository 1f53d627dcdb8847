WITH @clean_backlog, @merged,
old_values AS (
    FROM (SELECT COLUMNS(* EXCLUDE (id))::VARCHAR FROM weighing_history)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (tenant, tapahtumaid))))
),
new_values AS (
    FROM (SELECT drop_id, COLUMNS(* EXCLUDE (drop_id, modified_at, more))::VARCHAR FROM merged)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (tenant, tapahtumaid, drop_id))))
)
SELECT tenant, tapahtumaid, column_name, drop_id, old_value, new_value,
    CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'erased' ELSE 'altered' END AS change
FROM old_values JOIN new_values USING (tenant, tapahtumaid, column_name)
WHERE old_value IS DISTINCT FROM new_value

WITH @missing_tokens,
ids AS (
    SELECT tenant, tapahtumaid AS event_id, true AS stored FROM weighing_history
    UNION ALL
    SELECT tenant, tapweightguid, false FROM drop_rows JOIN drop_files USING (drop_id)
    WHERE row_no > 1 AND tapweightguid NOT IN (SELECT token FROM missing_tokens)
)
SELECT tenant, translate(rtrim(event_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded_id,
    count(DISTINCT event_id) AS spellings, min(event_id) AS first_spelling, max(event_id) AS last_spelling,
    count(*) FILTER (stored) AS stored_rows, count(*) FILTER (NOT stored) AS feed_records
FROM ids GROUP BY ALL HAVING spellings > 1

WITH @clean_backlog
SELECT drop_id, tenant, count(*) AS expected_rows, count(*) AS clean_rows, count(*) - count(tapahtumaid) AS null_ids,
    count(tapahtumaid) - count(DISTINCT tapahtumaid) AS repeated_ids, null_ids + repeated_ids = 0 AS sound
FROM clean_rows GROUP BY drop_id, tenant

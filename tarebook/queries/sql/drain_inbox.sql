WITH @pending,
taken AS (SELECT * FROM pending WHERE enabled),
@clean_files,
outcomes AS (
    SELECT *, CASE
        WHEN newest_rank > min(newest_rank) FILTER (file_status != 'success') OVER (PARTITION BY tenant) THEN 'blocked'
        WHEN file_status = 'success' THEN 'archived' ELSE file_status
    END AS outcome
    FROM file_outcomes
),
first_loads AS (
    SELECT tenant, tapahtumaid, min(newest_rank) AS newest_rank
    FROM storable_rows JOIN drops USING (drop_id, tenant) ANTI JOIN weighing_history USING (tenant, tapahtumaid)
    GROUP BY ALL
)
SELECT tenant, file_id, if(outcome = 'blocked', NULL, newest_rank) AS run_no, outcome,
    if(outcome = 'archived', exported_rows, 0) AS exported_rows,
    count(tapahtumaid) FILTER (outcome = 'archived') AS inserted_rows
FROM outcomes LEFT JOIN first_loads USING (tenant, newest_rank)
GROUP BY ALL

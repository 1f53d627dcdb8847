WITH @clean_backlog, @newest_batches
SELECT tenant, count(*) FILTER (action != 'kept') AS staged_rows, count(*) FILTER (action = 'updated') AS matched_rows,
    count(*) FILTER (action = 'inserted') AS inserted_rows, count(action) AS history_rows,
    count(action) - count(paino) AS unweighed_rows, coalesce(sum(paino), 0)::DOUBLE AS history_tonnes
FROM newest_drops LEFT JOIN upserted USING (tenant)
GROUP BY tenant

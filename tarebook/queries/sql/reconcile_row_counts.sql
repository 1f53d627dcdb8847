WITH @backlog, @cells, @typed_rows,
classed AS (
    SELECT drop_id, row_no, tapahtumaid, paino, CASE
        WHEN row_no = 1 THEN 'lead_in'
        WHEN tapahtumaid IS NULL THEN 'blank'
        WHEN count(*) OVER (PARTITION BY drop_id, tapahtumaid) > 1 THEN 'repeated'
        ELSE 'kept'
    END AS fate
    FROM drop_rows LEFT JOIN typed_rows USING (drop_id, row_no)
)
SELECT drop_id, tenant, count(row_no) AS raw_rows, count(*) FILTER (fate = 'lead_in') AS lead_in_rows,
    count(*) FILTER (fate = 'blank') AS blank_key_rows, count(*) FILTER (fate = 'repeated') AS repeated_key_rows,
    count(DISTINCT tapahtumaid) FILTER (fate = 'repeated') AS repeated_keys,
    count(*) FILTER (fate = 'kept') AS kept_rows, count(*) FILTER (fate = 'kept' AND paino = 0) AS zero_weight_rows,
    kept_rows - zero_weight_rows AS storable_rows
FROM drop_files LEFT JOIN classed USING (drop_id)
GROUP BY drop_id, tenant

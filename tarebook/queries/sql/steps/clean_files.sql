-- The `taken` pending files, each judged and cleaned as a drop of its tenant.
@base_list,
@csv_files,
drops AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY tenant, newest_rank) AS drop_id, tenant, file_id, newest_rank, modified_at,
        header_names, defect IS NOT NULL AS malformed
    FROM taken LEFT JOIN csv_headers USING (file_id) LEFT JOIN csv_defects USING (file_id)
),
records AS MATERIALIZED (SELECT drop_id, csv_records.* EXCLUDE (file_id) FROM drops JOIN csv_records USING (file_id)),
@clean_rows,
file_outcomes AS (
    SELECT drop_id, drops.tenant, file_id, newest_rank, verdict,
        CASE verdict WHEN 'accepted' THEN 'success' WHEN 'no_data' THEN 'no_data' ELSE 'failed' END AS file_status,
        count(row_no) AS exported_rows, coalesce(sum(paino), 0)::DOUBLE AS exported_tonnes
    FROM drops JOIN verdicts USING (drop_id) LEFT JOIN clean_rows USING (drop_id)
    GROUP BY ALL
)

WITH @newest_files, @merged
SELECT tenant, status, file_id,
    CASE WHEN status = 'success' THEN 'tapahtumat_2025-11-15_0600.' || lower(file_format) END AS export_name,
    exported_rows, count(tapahtumaid) AS history_rows, coalesce(sum(paino), 0)::DOUBLE AS history_tonnes
FROM statuses LEFT JOIN merged USING (tenant)
GROUP BY ALL

WITH @clean_backlog
SELECT drop_id, row_no, tenant,
    CASE
        WHEN row_no = 1 THEN 'lead_in'
        WHEN verdict != 'accepted' THEN verdict
        WHEN coalesce(tapweightguid, '') IN (SELECT token FROM missing_tokens) THEN 'blank_key'
        ELSE 'repeated_key'
    END AS reason,
    tapweightguid, parconcern, tappaino
FROM drop_rows JOIN verdicts USING (drop_id) ANTI JOIN clean_rows USING (drop_id, row_no)

WITH @newest_files,
named AS (
    SELECT DISTINCT request_id,
        lower(regexp_replace(unnest(string_split(name_list, ',')), '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g'))
            AS tenant
    FROM run_requests
),
numbered AS (
    SELECT request_id, tenant, status, row_number() OVER (PARTITION BY request_id ORDER BY tenant || '.json') AS run
    FROM named JOIN statuses USING (tenant) WHERE tenant != ''
),
handled AS (
    SELECT * FROM numbered
    QUALIFY run <= coalesce(min(run) FILTER (status = 'failed') OVER (PARTITION BY request_id), run)
)
SELECT request_id, coalesce(run, 0)::INT AS run, tenant,
    CASE status
        WHEN 'disabled' THEN 'Customer is not enabled.' WHEN 'no_data' THEN 'No data in source container.'
        WHEN 'success' THEN 'success' WHEN 'failed' THEN 'Ajo epäonnistui' ELSE 'invalid_name'
    END AS response
FROM run_requests LEFT JOIN handled USING (request_id)

WITH records AS (SELECT {'tenant': tenant, 'id': id} AS drop_id, 2 AS row_no, konserninumero FROM weighing_history),
@cells, @owners,
numbered AS (
    SELECT weighing_history.*, as_integer AS group_no
    FROM weighing_history JOIN cells ON drop_id.tenant = tenant AND drop_id.id = id
)
SELECT tenant, group_no,
    CASE
        WHEN konserni IS NULL THEN 'unregistered' WHEN group_no IS NULL THEN 'no_group' ELSE 'not_allowed'
    END AS reason,
    count(*) AS weighings, coalesce(sum(paino), 0)::DOUBLE AS tonnes, min(pvm) AS first_date, max(pvm) AS last_date,
    first_owner
FROM numbered LEFT JOIN tenants USING (tenant) LEFT JOIN owners USING (group_no)
WHERE NOT coalesce(list_contains(konserni, group_no), false)
GROUP BY ALL

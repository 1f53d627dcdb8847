WITH @backlog, @cells, @owners,
offenders AS (
    SELECT drop_id, as_integer AS group_no, tenant, count(*) AS records, min(row_no) AS first_row_no
    FROM cells JOIN drops USING (drop_id) JOIN tenants USING (tenant)
    WHERE raw_name = 'parconcern' AND NOT coalesce(list_contains(konserni, as_integer), false)
    GROUP BY ALL
)
SELECT offenders.*, coalesce(owner_count, 0) AS owner_count, first_owner
FROM offenders LEFT JOIN owners USING (group_no)

WITH @backlog, @cells, @typed_rows
SELECT tenant, date_trunc('week', modified_at)::DATE AS week_start, count(*) AS records,
    count(*) - count(tapahtumaid) AS blank_keys,
    count(*) FILTER (NOT coalesce(list_contains(konserni, more.group_no), false)) AS foreign_groups,
    count(*) - count(paino) AS no_weight, count(*) - count(pvm) AS no_date
FROM typed_rows LEFT JOIN tenants USING (tenant)
GROUP BY ALL

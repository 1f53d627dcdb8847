WITH refused AS (
    SELECT DISTINCT tenant, id, true AS is_refused
    FROM (SELECT tenant, id, COLUMNS(* EXCLUDE (tenant, id, pvm))::VARCHAR FROM weighing_history)
        UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (tenant, id))))
    JOIN base_columns ON lower(output_name) = name
    WHERE dtype = 'string' AND length(value) > max_length
),
stored AS (SELECT * FROM weighing_history ANTI JOIN refused USING (tenant, id)),
names AS (
    SELECT tenant, count(is_refused) AS refused_rows
    FROM (SELECT tenant FROM tenants UNION SELECT tenant FROM weighing_history) LEFT JOIN refused USING (tenant)
    GROUP BY ALL
)
SELECT tenant, count(id) AS stored_rows, refused_rows, coalesce(sum(paino), 0)::DOUBLE AS tonnes,
    count(id) - count(paino) AS unweighed_rows, min(pvm) AS first_date, max(pvm) AS last_date, max(id) AS max_id
FROM names LEFT JOIN stored USING (tenant)
GROUP BY ALL

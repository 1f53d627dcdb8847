WITH @backlog, @cells, @typed_rows,
latest AS (
    SELECT * FROM typed_rows WHERE tapahtumaid IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY tenant, tapahtumaid ORDER BY modified_at DESC, drop_id DESC, row_no DESC) = 1
)
SELECT tenant, pvm, count(*) AS weighings, sum(paino)::DOUBLE AS tonnes,
    coalesce(sum(paino) FILTER (contains(ewckoodi, '*')), 0)::DOUBLE AS hazardous_tonnes
FROM latest WHERE pvm IS NOT NULL AND paino IS NOT NULL
GROUP BY ALL

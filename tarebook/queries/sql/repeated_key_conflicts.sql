WITH @backlog, @cells,
repeated AS (
    SELECT drop_id, row_no, as_text AS tapweightguid FROM cells
    WHERE raw_name = 'tapweightguid' AND as_text IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY drop_id, as_text) > 1
),
per_column AS (
    SELECT drop_id, tapweightguid, source_name, ordinal, count(*) AS copies, min(row_no) AS first_row_no,
        max(row_no) AS last_row_no, count(DISTINCT coalesce(as_text, '')) > 1 AS differs
    FROM repeated JOIN cells USING (drop_id, row_no) JOIN base_columns ON lower(source_name) = raw_name
    GROUP BY ALL
)
SELECT drop_id, tapweightguid, tenant, copies, first_row_no, last_row_no,
    coalesce(string_agg(source_name, ',' ORDER BY ordinal) FILTER (differs), '') AS differing_columns,
    NOT bool_or(differs) AS identical
FROM per_column JOIN drops USING (drop_id)
GROUP BY ALL

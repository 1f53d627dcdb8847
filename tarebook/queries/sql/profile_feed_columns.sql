WITH @backlog, @cells
SELECT tenant, source_name, count(*) AS records, count(*) - count(as_text) AS missing_values,
    count(DISTINCT as_text) AS distinct_values, count(as_number) AS numeric_values,
    max(length(as_text))::INT AS longest, count(*) FILTER (length(as_text) > max_length) AS over_length
FROM cells JOIN drops USING (drop_id) JOIN base_columns ON lower(source_name) = raw_name
GROUP BY ALL

-- The lines of every accepted drop in its tenant's format.
export_columns AS (
    SELECT drop_id, tenant, lower(file_format) AS file_format, source_name, ordinal, output_name, dtype, decimals
    FROM accepted JOIN drops USING (drop_id, tenant) JOIN tenants USING (tenant) JOIN layouts USING (tenant)
    WHERE exported AND list_contains(header_names, source_name)
),
export_digits AS (
    SELECT *, round_even(as_number * pow(10, decimals), 0) AS units,
        coalesce(try_cast(abs(units) AS BIGINT) || 'e-' || decimals, abs(as_number)::VARCHAR) AS written,
        replace(split_part(written, 'e', 1), '.', '') AS digits,
        length(regexp_extract(written, '\d+')) + coalesce(try_cast(split_part(written, 'e', 2) AS INT), 0) AS point
    FROM export_columns
    JOIN (SELECT drop_id, row_no FROM clean_rows) USING (drop_id)
    LEFT JOIN known_sources USING (source_name)
    LEFT JOIN cells USING (drop_id, row_no, raw_name)
),
export_values AS (
    SELECT drop_id, row_no, file_format, ordinal, output_name, NOT regexp_matches(dtype, '^(int|float)') AS is_text,
        if(coalesce(units, as_number) < 0, '-', '')
            || coalesce(nullif(ltrim(rpad(digits, greatest(point, 0)::INT, '0'), '0'), ''), '0') AS whole,
        repeat('0', -point) || digits[greatest(point, 0) + 1:] AS fraction,
        CASE
            WHEN dtype LIKE 'int%' THEN as_integer::VARCHAR
            WHEN is_text
                THEN CASE output_name WHEN 'Pvm' THEN as_date::VARCHAR WHEN 'Kello' THEN as_time ELSE as_text END
            WHEN as_number IS NULL THEN NULL
            WHEN file_format = 'json' AND decimals IS NOT NULL THEN rtrim(whole || '.' || fraction, '.')
            ELSE whole || '.' || coalesce(nullif(rtrim(fraction, '0'), ''), '0')
        END AS value
    FROM export_digits
    UNION ALL BY NAME
    SELECT drop_id, 0 AS row_no, file_format, ordinal, output_name AS value
    FROM export_columns WHERE file_format = 'csv'
),
export_fields AS (
    SELECT drop_id, row_no, ordinal, [
            '"' || array_to_string(
                [if(ascii(part) < 32, lower(to_json(part)), to_json(part)::VARCHAR)[2:-2]
                    FOR part IN regexp_extract_all(text, '[\x00-\x1f]|[^\x00-\x1f]+')], '') || '"'
            FOR text IN [output_name, value]
        ] AS escaped,
        CASE
            WHEN file_format = 'json' THEN escaped[1] || ':' || coalesce(if(is_text, escaped[2], value), 'null')
            WHEN regexp_matches(value, '[;"\r\n]') THEN '"' || replace(value, '"', '""') || '"'
            ELSE coalesce(value, '')
        END AS field
    FROM export_values
),
export_rows AS (
    SELECT drop_id, row_no FROM clean_rows UNION ALL SELECT drop_id, 0 FROM accepted
),
export_lines AS (
    SELECT drop_id, tenant, lower(file_format) = 'csv' AS is_csv,
        if(row_no = 0 AND NOT is_csv, count(*) OVER (PARTITION BY drop_id),
            row_number() OVER (PARTITION BY drop_id ORDER BY row_no) - 1) AS line_no,
        CASE
            WHEN is_csv THEN array_to_string(coalesce(fields, []), ';')
            WHEN row_no = 0 THEN ']'
            ELSE if(line_no = 1, '[{', ',{') || array_to_string(coalesce(fields, []), ',') || '}'
        END AS line
    FROM export_rows JOIN accepted USING (drop_id) JOIN tenants USING (tenant)
    LEFT JOIN (SELECT drop_id, row_no, list(field ORDER BY ordinal) AS fields FROM export_fields GROUP BY ALL)
        USING (drop_id, row_no)
)

-- Every CSV file of the inbox, split into fields. Latin-1 is turned into UTF-8 on the bytes' hex digits.
csv_texts AS (
    SELECT file_id, decode(unhex(replace(replace(replace(replace(replace(
        regexp_replace(regexp_replace(hex(file_bytes), '(..)', ' \1', 'g'), ' ([89AB])', 'C2\1', 'g'),
        ' C', 'C38'), ' D', 'C39'), ' E', 'C3A'), ' F', 'C3B'), ' ', ''))) || e'\r\n' AS content
    FROM inbox_files WHERE lower(file_path) LIKE '%.csv'
),
csv_tokens AS (
    SELECT file_id, unnest(tokens) AS token, unnest(range(len(tokens))) AS token_no
    FROM (SELECT file_id, regexp_extract_all(content, '("([^"]|"")*"?)?[^;\n]*[;\n]') AS tokens FROM csv_texts)
),
csv_lines AS (
    SELECT *, regexp_replace(token, '(;|\r?\n)$', '') AS written,
        count(*) FILTER (NOT ends_with(token, ';'))
            OVER (PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM csv_tokens
),
csv_fields AS MATERIALIZED (
    SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no,
        row_number() OVER (PARTITION BY file_id, line_no ORDER BY token_no) AS field_no,
        regexp_full_match(token, '"([^"]|"")*') AS left_open,
        replace(regexp_extract(written, '^"(([^"]|"")*)"', 1), '""', '"')
            || regexp_replace(written, '^"([^"]|"")*"', '') AS field
    FROM (SELECT * FROM csv_lines QUALIFY written != '' OR count(*) OVER (PARTITION BY file_id, line_no) > 1)
),
csv_headers AS (
    SELECT file_id, list(field ORDER BY field_no) AS header_names
    FROM csv_fields WHERE row_no = 0 GROUP BY file_id HAVING NOT bool_or(left_open)
),
csv_defects AS (
    SELECT file_id, row_no AS defect_row_no,
        CASE WHEN row_no IS NULL THEN 'no_header' WHEN left_open THEN 'open_quote' ELSE 'too_wide' END AS defect
    FROM (SELECT file_id FROM csv_texts) LEFT JOIN csv_fields USING (file_id) LEFT JOIN csv_headers USING (file_id)
    WHERE row_no IS NULL OR left_open OR field_no > len(header_names)
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY row_no, defect) = 1
),
csv_records AS (
    SELECT * FROM (
        SELECT file_id, row_no, name, nullif(field, '') AS field
        FROM csv_fields
        LEFT JOIN (
            SELECT file_id, field AS name, min(field_no) AS field_no FROM csv_fields WHERE row_no = 0 GROUP BY ALL
        ) USING (file_id, field_no)
        ANTI JOIN csv_defects USING (file_id)
        WHERE row_no > 0
    ) PIVOT (max(field) FOR name IN (
        'TAPWeightGuid' AS tapweightguid, 'PRTName' AS prtname, 'TAPAsnro' AS tapasnro, 'PARDName1' AS pardname1,
        'PARDName4' AS pardname4, 'TAPPvm' AS tappvm, 'TAPKlo' AS tapklo, 'TAPTyyppi' AS taptyyppi,
        'TAPNimi' AS tapnimi, 'TYPTRyhma' AS typtryhma, 'TAPMaara' AS tapmaara, 'TAPHinta' AS taphinta,
        'TAPKasit' AS tapkasit, 'TAPPaino' AS tappaino, 'TAPYht' AS tapyht, 'TAPKierPros' AS tapkierpros,
        'TAPHyoPros' AS taphyopros, 'TAPOJHK' AS tapojhk, 'TAPJKoodi' AS tapjkoodi, 'PARConcern' AS parconcern,
        'PARMark' AS parmark, 'PARName1' AS parname1, 'TAPKaatop' AS tapkaatop,
        'TAPKaatopDefinition' AS tapkaatopdefinition, 'TAPAuto' AS tapauto, 'TAPAstiat' AS tapastiat,
        'TAPMatka' AS tapmatka
    ) GROUP BY file_id, row_no)
)

-- One row per body record and raw column, with every way to read its text.
@missing_tokens,
cell_texts AS (
    SELECT drop_id, row_no, raw_name, raw,
        CASE WHEN raw NOT IN (SELECT token FROM missing_tokens) THEN raw END AS as_text
    FROM records UNPIVOT INCLUDE NULLS (raw FOR raw_name IN (COLUMNS(* EXCLUDE (drop_id, row_no))))
    WHERE row_no > 1
),
cell_parts AS (
    SELECT *, trim(as_text, ' ') AS bare,
        CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(replace(bare, ',', '.') AS DOUBLE) END AS nearest,
        CASE
            WHEN regexp_full_match(bare, '\d{1,2}\.\d{1,2}\.\d{4}( \d{1,2}:\d\d(:\d\d)?)?')
                OR regexp_full_match(bare, '\d{1,2}/\d{1,2}/\d{4}|\d{1,2}-\d{1,2}-\d{4}')
                THEN list_reverse(regexp_extract_all(bare, '\d+')[:3])
            WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN string_split(bare, '-')
        END AS ymd,
        CASE WHEN regexp_full_match(bare, '(?s)\d+:\d+(:.*)?')
            THEN [ltrim(part, '0') FOR part IN string_split(bare, ':')[:2]] END AS clock
    FROM cell_texts
),
cells AS MATERIALIZED (
    SELECT drop_id, row_no, raw_name, raw, as_text,
        CASE WHEN isfinite(nearest) THEN nearest END AS as_number,
        try_cast(trunc(as_number) AS BIGINT) AS as_integer,
        CASE WHEN ymd[1] != '0000' THEN try_cast(array_to_string(ymd, '-') AS DATE) END AS as_date,
        array_to_string([repeat('0', 2 - length(part)) || part FOR part IN clock], ':') AS as_time,
        coalesce(lower(bare) = 'nan', true) AS lacks_time
    FROM cell_parts
)

WITH base AS (
    SELECT source_name, ordinal, output_name, dtype, max_length, decimals FROM base_columns
    UNION ALL VALUES ('TAPAuto', 25, 'Ajoneuvo', 'string', 255, NULL), ('TAPMatka', 26, 'Matka', 'float', NULL, 1)
),
@backlog, @clean_rows, @merged
SELECT * EXCLUDE (drop_id, modified_at, more), more.vehicle AS ajoneuvo, more.rounded_distance AS matka FROM merged

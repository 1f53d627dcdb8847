base AS (SELECT * FROM base_columns)

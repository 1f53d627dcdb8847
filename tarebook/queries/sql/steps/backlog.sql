drops AS (SELECT *, false AS malformed FROM drop_files),
records AS (SELECT * FROM drop_rows)

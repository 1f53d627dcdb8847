WITH @backlog, @cells
SELECT drop_id, row_no, day.as_date AS pvm, clock.as_time AS kello,
    CASE WHEN day.as_text IS NULL THEN 'missing' WHEN pvm IS NULL THEN 'unreadable' ELSE 'ok' END AS date_state,
    CASE WHEN clock.lacks_time THEN 'missing' WHEN kello IS NULL THEN 'unreadable' ELSE 'ok' END AS time_state
FROM cells AS day JOIN cells AS clock USING (drop_id, row_no)
WHERE day.raw_name = 'tappvm' AND clock.raw_name = 'tapklo'

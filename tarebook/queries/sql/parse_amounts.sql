WITH @backlog, @cells, @typed_rows,
missing AS (
    SELECT drop_id, row_no, (count(*) - count(as_text))::INT AS missing_fields FROM cells
    WHERE raw_name IN (
        'tapmaara', 'taphinta', 'tapkasit', 'tappaino', 'tapyht', 'tapkierpros', 'taphyopros', 'tapmatka', 'tapastiat'
    )
    GROUP BY ALL
)
SELECT drop_id, row_no, maara, hinta, jkmaksu, paino, yhteensa, materiaalihyotyaste, energiahyotyaste,
    more.distance AS matka, more.bins AS astiat, missing_fields,
    (9 - missing_fields - list_count(
        [matka, astiat, maara, hinta, jkmaksu, paino, yhteensa, materiaalihyotyaste, energiahyotyaste]
    ))::INT AS unreadable_fields
FROM typed_rows JOIN missing USING (drop_id, row_no)

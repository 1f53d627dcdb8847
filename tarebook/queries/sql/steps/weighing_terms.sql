terms AS (
    SELECT *, paino::DECIMAL(20, 3) AS w, materiaalihyotyaste * 0.01 AS m, energiahyotyaste * 0.01 AS e, m + e AS s,
        coalesce(contains(ewckoodi, '*'), false) AS hazardous,
        coalesce(tuoteryhma IN ('AS', 'KAA', 'VI'), false) AS disposal_group
    FROM weighing_history
)

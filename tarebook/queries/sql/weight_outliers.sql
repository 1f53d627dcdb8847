WITH weighed AS (
    SELECT *, median((abs(paino) * 1000::HUGEINT)::DOUBLE) OVER (PARTITION BY tuoteryhma) AS median_kilos,
        count(*) OVER (PARTITION BY tuoteryhma) AS group_rows
    FROM weighing_history WHERE paino != 0
)
SELECT tenant, tapahtumaid, tuoteryhma, paino, median_kilos / 1000 AS median_tonnes, group_rows,
    abs(paino)::DOUBLE / median_tonnes AS ratio
FROM weighed WHERE (abs(paino) * 1000::HUGEINT)::DOUBLE >= 100 * median_kilos

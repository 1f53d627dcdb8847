-- The published figures for each group_key of `reported`, worked out in whole ten-millionths of a tonne.
report_terms AS (
    SELECT group_key, (paino * 1000::HUGEINT)::HUGEINT AS w,
        (materiaalihyotyaste * 100)::HUGEINT AS m, (energiahyotyaste * 100)::HUGEINT AS e,
        coalesce(tuoteryhma IN ('AS', 'KAA', 'VI'), false) AS disposed
    FROM reported
),
report_sums AS (
    SELECT group_key,
        coalesce(sum((m + e) * w) FILTER (NOT disposed), 0) AS recovery,
        coalesce(sum(10000 * w) FILTER (disposed), 0) AS disposal,
        coalesce(sum(m * w), 0) AS recycling,
        coalesce(sum(e * w), 0) AS other_recovery,
        coalesce(sum(10000 * w) FILTER (disposed AND m + e IN (0, 10000)), 0) AS landfilling,
        coalesce(sum(10000 * w) FILTER (disposed AND m + e > 0 AND m + e < 10000), 0) AS other_disposal
    FROM report_terms GROUP BY ALL
),
report_fractions AS (
    SELECT group_key, other_recovery + landfilling + other_disposal AS non_recycled,
        [[amount, 10000] FOR amount IN
            [recovery, disposal, recycling, other_recovery, landfilling, other_disposal, non_recycled]]
        || [[10000 * non_recycled * sign(recovery + disposal), greatest(abs(recovery + disposal), 1)]] AS fractions
    FROM report_sums
),
report_rounded AS (
    SELECT group_key, [
        sign(f[1]) * (abs(f[1]) // f[2] + (2 * (abs(f[1]) % f[2]) + abs(f[1]) // f[2] % 2 > f[2])::INT)
        FOR f IN fractions
    ] AS whole,
    [(kilos || 'e-3')::DOUBLE FOR kilos IN whole] AS tonnes
    FROM report_fractions
),
figures AS (
    SELECT unnest(group_key), tonnes[1] AS recovery, tonnes[2] AS disposal, 0::DOUBLE AS preparation_for_reuse,
        tonnes[3] AS recycling, tonnes[4] AS other_recovery, 0::DOUBLE AS incineration,
        tonnes[5] AS landfilling, tonnes[6] AS other_disposal, tonnes[7] AS non_recycled,
        (whole[8] || 'e-2')::DOUBLE AS non_recycled_pct
    FROM report_rounded
)

WITH @weighing_terms
SELECT tenant, coalesce(sum(w), 0)::DOUBLE AS weighed,
    coalesce(sum(if(disposal_group, 1, s) * w), 0)::DOUBLE AS reported,
    coalesce(sum(w) FILTER (NOT disposal_group AND s IS NULL), 0)::DOUBLE AS lost_to_null_rates,
    coalesce(sum((1 - s) * w) FILTER (NOT disposal_group), 0)::DOUBLE AS unrecovered,
    coalesce(sum(w) FILTER (disposal_group AND (s IS NULL OR s < 0 OR s > 1)), 0)::DOUBLE AS unassigned_disposal,
    coalesce(sum(e * w) FILTER (disposal_group AND s BETWEEN 0 AND 1), 0)::DOUBLE AS counted_twice,
    count(*) - count(w) AS unweighed_rows
FROM terms GROUP BY tenant

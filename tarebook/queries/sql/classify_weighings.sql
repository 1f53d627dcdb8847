WITH @weighing_terms
SELECT tenant, tapahtumaid, hazardous, disposal_group, m::DOUBLE AS material_fraction, e::DOUBLE AS energy_fraction,
    coalesce(CASE WHEN NOT disposal_group THEN s * w END, 0)::DOUBLE AS recovery,
    coalesce(CASE WHEN disposal_group THEN w END, 0)::DOUBLE AS disposal,
    coalesce(m * w, 0)::DOUBLE AS recycling,
    coalesce(e * w, 0)::DOUBLE AS other_recovery,
    coalesce(CASE WHEN disposal_group AND s IN (0, 1) THEN w END, 0)::DOUBLE AS landfilling,
    coalesce(CASE WHEN disposal_group AND s > 0 AND s < 1 THEN w END, 0)::DOUBLE AS other_disposal
FROM terms

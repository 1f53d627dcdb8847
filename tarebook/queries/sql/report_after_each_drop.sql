WITH @clean_backlog, @merged,
histories AS (
    SELECT accepted.drop_id, tenant, coalesce(contains(ewckoodi, '*'), false) AS hazardous,
        tuoteryhma, paino, materiaalihyotyaste, energiahyotyaste
    FROM accepted JOIN versions USING (tenant)
    WHERE versions.drop_id IS NULL
        OR (versions.modified_at, versions.drop_id) <= (accepted.modified_at, accepted.drop_id)
    QUALIFY row_number() OVER (
        PARTITION BY accepted.drop_id, tapahtumaid ORDER BY versions.modified_at DESC NULLS LAST, versions.drop_id DESC
    ) = 1
),
reported AS (
    SELECT struct_pack(drop_id, hazardous, tenant) AS group_key, * FROM histories
    UNION ALL BY NAME
    SELECT struct_pack(drop_id, hazardous := unnest([false, true]), tenant) AS group_key FROM accepted
),
@figures
SELECT drop_id, hazardous, tenant, coalesce(weighings, 0) AS weighings, recovery, disposal, recycling,
    other_recovery, landfilling, other_disposal, non_recycled, non_recycled_pct
FROM figures
LEFT JOIN (SELECT drop_id, hazardous, count(*) AS weighings FROM histories GROUP BY ALL) USING (drop_id, hazardous)

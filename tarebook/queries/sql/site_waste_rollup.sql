WITH reported AS (
    SELECT {
        'level': level,
        'tenant': if(level != 'all', tenant, NULL),
        'konserninumero': if(level IN ('site', 'group'), konserninumero, NULL),
        'tyhjennyskohde': if(level = 'site', tyhjennyskohde, NULL)
    } AS place,
    struct_insert(
        place,
        weighings := count(*) OVER (PARTITION BY place),
        hazardous_tonnes := coalesce(sum(paino) FILTER (contains(ewckoodi, '*')) OVER (PARTITION BY place), 0)::DOUBLE
    ) AS group_key, *
    FROM (SELECT *, unnest(['site', 'group', 'tenant', 'all']) AS level FROM weighing_history)
),
@figures
SELECT level, tenant, konserninumero, tyhjennyskohde, weighings,
    recovery, disposal, recycling, non_recycled, non_recycled_pct, hazardous_tonnes
FROM figures

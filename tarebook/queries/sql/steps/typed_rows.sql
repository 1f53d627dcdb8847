-- Every body record with its fields typed, whatever its drop's verdict.
typed_cells AS (
    SELECT drop_id, row_no, raw_name, {
        'text': as_text, 'date': as_date, 'time': as_time, 'number': as_number, 'integer': as_integer,
        'd1': try_cast(try_cast(round_even(as_number * 10, 0) AS BIGINT)::DECIMAL(30, 0) * 0.1 AS DECIMAL(16, 1)),
        'd2': try_cast(try_cast(round_even(as_number * 100, 0) AS BIGINT)::DECIMAL(30, 0) * 0.01 AS DECIMAL(16, 2)),
        'd3': try_cast(try_cast(round_even(as_number * 1000, 0) AS BIGINT)::DECIMAL(30, 0) * 0.001 AS DECIMAL(16, 3))
    } AS readings
    FROM cells
),
typed_rows AS MATERIALIZED (
    SELECT drop_id, row_no, tenant, modified_at,
        f['tapweightguid'].text AS tapahtumaid, f['prtname'].text AS asiakasryhma,
        f['tapasnro'].text AS asiakasnro, f['pardname1'].text AS tyhjennyskohde, f['pardname4'].text AS osoite,
        f['tappvm'].date AS pvm, f['tapklo'].time AS kello, f['taptyyppi'].text AS tyyppi,
        f['tapnimi'].text AS nimike, f['typtryhma'].text AS tuoteryhma, f['tapmaara'].d2 AS maara,
        f['taphinta'].d2 AS hinta, f['tapkasit'].d2 AS jkmaksu, f['tappaino'].d3 AS paino,
        f['tapyht'].d2 AS yhteensa, f['tapkierpros'].d2 AS materiaalihyotyaste,
        f['taphyopros'].d2 AS energiahyotyaste, f['tapojhk'].text AS kasittelytapa,
        f['tapjkoodi'].text AS ewckoodi, f['parconcern'].text AS konserninumero, f['parmark'].text AS viite,
        f['parname1'].text AS maksaja, f['tapkaatop'].text AS vopkoodi,
        f['tapkaatopdefinition'].text AS vastaanottopaikka,
        {
            'group_no': f['parconcern'].integer, 'vehicle': f['tapauto'].text, 'bins': f['tapastiat'].integer,
            'distance': f['tapmatka'].number, 'rounded_distance': f['tapmatka'].d1
        } AS more
    FROM (SELECT drop_id, row_no, map_from_entries(list((raw_name, readings))) AS f FROM typed_cells GROUP BY ALL)
    JOIN drops USING (drop_id)
)

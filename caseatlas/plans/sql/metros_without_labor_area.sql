-- Census metros that no labor area names, one row per member county (the extra
-- member included) with the county's staffed hospital beds.
WITH metros AS (
    SELECT CAST(cbsa AS INTEGER) AS cbsa, name AS msa_name, lsad AS msa_type,
           CAST(popestimate2018 AS BIGINT) AS msa_pop
    FROM metro_delineation
    WHERE lsad IN ('Metropolitan Statistical Area', 'Micropolitan Statistical Area')
),
listed AS (
    SELECT CAST(cbsa AS INTEGER) AS cbsa, stcou AS fips_stcou, name AS county_name,
           CAST(popestimate2018 AS BIGINT) AS county_pop
    FROM metro_delineation WHERE lsad = 'County or equivalent'
),
members AS (
    SELECT * FROM listed
    UNION ALL
    SELECT 39300, '90044', 'Rhode Island Unassigned', CAST(1 AS BIGINT)
    WHERE NOT EXISTS (SELECT 1 FROM listed WHERE cbsa = 39300 AND fips_stcou = '90044')
),
beds AS (
    SELECT fips,
           CAST(sum(CAST(trunc(TRY_CAST(NULLIF(trim(num_staffed_beds), '') AS DECIMAL(38, 10)))
                         AS BIGINT)) AS BIGINT) AS staffed_beds
    FROM hospitals GROUP BY fips
)
SELECT m.cbsa, m.msa_name, m.msa_type, m.msa_pop, c.fips_stcou, c.county_name, c.county_pop,
       b.staffed_beds
FROM metros m
LEFT JOIN members c ON c.cbsa = m.cbsa
LEFT JOIN beds b ON b.fips = c.fips_stcou
WHERE CAST(m.cbsa AS VARCHAR) NOT IN (SELECT DISTINCT trim(area_code) FROM labor_area_sheet)

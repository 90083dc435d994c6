-- Metro delineation routed into metro, division and the two member-county tables,
-- plus the extra member (39300, '90044') unless that pair is already listed.
WITH d AS (
    SELECT CAST(cbsa AS INTEGER) AS cbsa, CAST(mdiv AS INTEGER) AS mdiv, stcou, name, lsad,
           CAST(popestimate2018 AS BIGINT) AS pop_2018
    FROM metro_delineation
),
members AS (
    SELECT 'census_msa_counties' AS target, cbsa, CAST(NULL AS INTEGER) AS mdiv, stcou AS code,
           name, CAST(NULL AS VARCHAR) AS kind, pop_2018
    FROM d WHERE lsad = 'County or equivalent'
)
SELECT 'census_msa' AS target, cbsa, CAST(NULL AS INTEGER) AS mdiv, CAST(NULL AS VARCHAR) AS code,
       name, lsad AS kind, pop_2018
FROM d WHERE lsad IN ('Metropolitan Statistical Area', 'Micropolitan Statistical Area')
UNION ALL
SELECT 'census_mdiv', cbsa, mdiv, NULL, name, NULL, pop_2018
FROM d WHERE lsad = 'Metropolitan Division'
UNION ALL
SELECT * FROM members
UNION ALL
SELECT 'census_msa_counties', 39300, NULL, '90044', 'Rhode Island Unassigned', NULL, CAST(1 AS BIGINT)
WHERE NOT EXISTS (SELECT 1 FROM members WHERE cbsa = 39300 AND code = '90044')
UNION ALL
SELECT 'census_mdiv_counties', cbsa, mdiv, stcou, name, NULL, pop_2018
FROM d WHERE lsad = 'County or equivalent' AND mdiv IS NOT NULL

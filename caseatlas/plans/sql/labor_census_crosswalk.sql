-- Each labor-area county (areas named '...PR' left out) beside its census county and
-- the census metro whose code equals the area id.
WITH sheet AS (
    SELECT *, trim(area_code) AS area_id FROM labor_area_sheet
),
areas AS (
    SELECT area_id, CASE WHEN length(area_id) = 5 THEN '4' ELSE '6' END AS area_type,
           arg_min(area_name, row_no) AS msa_name
    FROM sheet GROUP BY area_id
),
census AS (
    SELECT lpad(CAST(state AS VARCHAR), 2, '0') || lpad(CAST(county AS VARCHAR), 3, '0') AS fips,
           stname AS state, ctyname AS county, CAST(popestimate2018 AS BIGINT) AS pop_2018
    FROM census_counties
),
metros AS (
    SELECT CAST(cbsa AS INTEGER) AS cbsa, name, CAST(popestimate2018 AS BIGINT) AS pop_2018, lsad
    FROM metro_delineation
    WHERE lsad IN ('Metropolitan Statistical Area', 'Micropolitan Statistical Area')
)
SELECT a.area_id AS bls_area, a.area_type, a.msa_name AS bls_msa_name, s.state_abbr AS bls_state,
       s.county_code, s.township_code, s.county_name AS bls_county_name,
       c.state AS census_state, c.county AS census_county, c.pop_2018 AS county_pop,
       m.cbsa AS census_msa_cbsa, m.name AS census_msa_name, m.pop_2018 AS census_msa_pop,
       m.lsad AS census_msa_type
FROM areas a
JOIN sheet s ON s.area_id = a.area_id
LEFT JOIN census c ON c.fips = s.state_code || s.county_code
LEFT JOIN metros m ON CAST(m.cbsa AS VARCHAR) = a.area_id
WHERE NOT coalesce(a.msa_name LIKE '%PR', false)

-- Labor-area counties whose area is no census metro (areas named '...PR' left out),
-- with census population and staffed hospital beds of the county.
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
metro_ids AS (
    SELECT DISTINCT CAST(cbsa AS VARCHAR) AS area_id FROM metro_delineation
    WHERE lsad IN ('Metropolitan Statistical Area', 'Micropolitan Statistical Area')
),
beds AS (
    SELECT fips,
           CAST(sum(CAST(trunc(TRY_CAST(NULLIF(trim(num_staffed_beds), '') AS DECIMAL(38, 10)))
                         AS BIGINT)) AS BIGINT) AS staffed_beds
    FROM hospitals GROUP BY fips
)
SELECT a.area_id AS bls_area, a.area_type, a.msa_name AS bls_msa_name, s.state_abbr AS bls_state,
       s.county_code, s.township_code, s.county_name AS bls_county_name,
       c.state AS census_state, c.county AS census_county, c.pop_2018 AS county_pop,
       b.staffed_beds
FROM areas a
JOIN sheet s ON s.area_id = a.area_id
LEFT JOIN census c ON c.fips = s.state_code || s.county_code
LEFT JOIN beds b ON b.fips = s.state_code || s.county_code
WHERE a.area_id NOT IN (SELECT area_id FROM metro_ids)
  AND NOT coalesce(a.msa_name LIKE '%PR', false)

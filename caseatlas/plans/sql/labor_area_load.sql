-- Labor areas (type '4' for a 5-character code, else '6'; name of the first sheet row)
-- stacked with the area-by-county bridge of every sheet row.
WITH s AS (
    SELECT *, trim(area_code) AS area_id FROM labor_area_sheet
)
SELECT 'bls_areas' AS target, area_id,
       CASE WHEN length(area_id) = 5 THEN '4' ELSE '6' END AS area_type,
       arg_min(area_name, row_no) AS msa_name,
       CAST(NULL AS VARCHAR) AS state_code, CAST(NULL AS VARCHAR) AS state_name,
       CAST(NULL AS VARCHAR) AS state_abbr, CAST(NULL AS VARCHAR) AS county_code,
       CAST(NULL AS VARCHAR) AS township_code, CAST(NULL AS VARCHAR) AS county_or_township_name,
       CAST(NULL AS VARCHAR) AS fips_stcou
FROM s
GROUP BY area_id
UNION ALL
SELECT 'bls_area_counties', area_id, NULL, NULL, state_code, state_name, state_abbr, county_code,
       township_code, county_name, state_code || county_code
FROM s

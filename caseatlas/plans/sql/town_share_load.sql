-- Town population shares of labor areas, the state code found by exact census state name.
WITH codes AS (
    SELECT DISTINCT lpad(CAST(state AS VARCHAR), 2, '0') AS state_code, stname AS state_name
    FROM census_counties
)
SELECT t.area_id, c.state_code, t.county_code, t.township_code,
       t.town_name AS town_or_county_name, t.share AS pct_of_msa_by_population,
       c.state_code || t.county_code AS fips_stcou
FROM town_shares t
JOIN codes c ON c.state_name = t.state_name

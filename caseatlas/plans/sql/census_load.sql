-- Census county and state-total rows with a 5-character county code.
SELECT CAST(region AS INTEGER) AS region,
       CAST(division AS INTEGER) AS division,
       CAST(state AS INTEGER) AS state_num,
       CAST(county AS INTEGER) AS county_num,
       lpad(CAST(state AS VARCHAR), 2, '0') || lpad(CAST(county AS VARCHAR), 3, '0') AS fips,
       stname AS state,
       ctyname AS county,
       CAST(popestimate2018 AS BIGINT) AS pop_2018
FROM census_counties

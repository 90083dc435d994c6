-- The county series feed with strict counts and name-based code overrides.
WITH o AS (
    SELECT state, county, min(fips) AS fips FROM key_rules WHERE rule = 'series_override' GROUP BY state, county
)
SELECT TRY_CAST(s.date AS DATE) AS file_date,
       s.county AS county_name,
       s.state AS state_name,
       COALESCE(o.fips, s.fips) AS fips,
       CASE WHEN regexp_full_match(trim(s.cases), '-?[0-9]+') THEN TRY_CAST(trim(s.cases) AS BIGINT) END AS cases,
       CASE WHEN regexp_full_match(trim(s.deaths), '-?[0-9]+') THEN TRY_CAST(trim(s.deaths) AS BIGINT) END AS deaths
FROM county_series s
LEFT JOIN o ON s.state = o.state AND s.county = o.county

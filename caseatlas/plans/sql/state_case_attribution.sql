-- Reported cases per date and state: all, those whose code is in the county table, those
-- whose code is a member of a metro, and those in neither.
WITH placed AS (
    SELECT file_date, state_name, cases,
           coalesce(fips IN (SELECT fips FROM {{county_daily}}), false) AS in_county,
           coalesce(fips IN (SELECT code FROM {{metro_hierarchy_load}}
                             WHERE target = 'census_msa_counties' AND code IS NOT NULL
                               AND CAST(cbsa AS VARCHAR) IN (SELECT geoid FROM {{metro_daily}})), false) AS in_metro
    FROM {{spliced_cases}}
)
SELECT file_date, state_name,
       CAST(coalesce(sum(cases), 0) AS BIGINT) AS total_cases,
       CAST(coalesce(sum(cases) FILTER (WHERE in_county), 0) AS BIGINT) AS county_cases,
       CAST(coalesce(sum(cases) FILTER (WHERE in_metro), 0) AS BIGINT) AS metro_cases,
       CAST(coalesce(sum(cases) FILTER (WHERE NOT in_county AND NOT in_metro), 0) AS BIGINT) AS unplaced_cases
FROM placed
GROUP BY file_date, state_name

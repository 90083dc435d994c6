-- Cases and deaths per census county and date, with population and hospital capacity;
-- a county without case rows gets one row with no date.
WITH counties AS (
    SELECT c.fips, c.county || ', ' || s.abbreviation AS area_name, c.pop_2018 AS population
    FROM (
        -- A county listed twice counts once: its smallest row.
        SELECT DISTINCT ON (fips) * FROM {{census_load}}
        ORDER BY fips, region NULLS FIRST, division NULLS FIRST, state_num NULLS FIRST,
                 county_num NULLS FIRST, state NULLS FIRST, county NULLS FIRST, pop_2018 NULLS FIRST
    ) c
    JOIN state_names s ON s.state_name = c.state
    WHERE c.county_num <> 0
),
sums AS (
    SELECT fips, file_date, sum(cases) AS cases, sum(deaths) AS deaths
    FROM {{spliced_cases}}
    WHERE file_date IS NOT NULL AND fips IS NOT NULL
    GROUP BY fips, file_date
),
cap AS (SELECT * FROM {{county_capacity}})
SELECT 'county' AS area_kind, k.fips AS geoid, CAST(0 AS INTEGER) AS cbsa, k.fips, k.area_name,
       'County' AS area_type, k.population, s.file_date,
       CAST(s.cases AS BIGINT) AS cases, CAST(s.deaths AS BIGINT) AS deaths,
       cap.num_hospitals, cap.licensed_beds, cap.staffed_beds, cap.icu_beds,
       cap.combined_bed_utilization
FROM counties k
LEFT JOIN sums s ON s.fips = k.fips
LEFT JOIN cap ON cap.fips = k.fips

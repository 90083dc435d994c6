-- Cases and deaths per census metro and date over its member counties, with metro
-- population and capacity; a metro with a member that never reports also gets one
-- row with no date.
WITH metros AS (
    -- A metro listed twice counts once: its smallest row.
    SELECT DISTINCT ON (cbsa) cbsa, name AS msa_name, kind AS msa_type, pop_2018
    FROM {{metro_hierarchy_load}} WHERE target = 'census_msa'
    ORDER BY cbsa, msa_name NULLS FIRST, msa_type NULLS FIRST, pop_2018 NULLS FIRST
),
members AS (
    SELECT DISTINCT cbsa, code AS fips
    FROM {{metro_hierarchy_load}} WHERE target = 'census_msa_counties'
),
sums AS (
    SELECT fips, file_date, sum(cases) AS cases, sum(deaths) AS deaths
    FROM {{spliced_cases}}
    WHERE file_date IS NOT NULL AND fips IS NOT NULL
    GROUP BY fips, file_date
),
daily AS (
    SELECT m.cbsa, s.file_date, sum(s.cases) AS cases, sum(s.deaths) AS deaths
    FROM members m JOIN sums s ON s.fips = m.fips
    GROUP BY m.cbsa, s.file_date
),
silent AS (
    SELECT DISTINCT cbsa, CAST(NULL AS DATE) AS file_date, CAST(NULL AS HUGEINT) AS cases,
           CAST(NULL AS HUGEINT) AS deaths
    FROM members WHERE fips NOT IN (SELECT fips FROM sums)
),
cap AS (SELECT * FROM {{metro_capacity}})
SELECT 'metro' AS area_kind, CAST(t.cbsa AS VARCHAR) AS geoid, t.cbsa, CAST(NULL AS VARCHAR) AS fips,
       t.msa_name AS area_name, t.msa_type AS area_type, t.pop_2018 AS population, d.file_date,
       CAST(d.cases AS BIGINT) AS cases, CAST(d.deaths AS BIGINT) AS deaths,
       cap.num_hospitals, cap.licensed_beds, cap.staffed_beds, cap.icu_beds,
       cap.combined_bed_utilization
FROM metros t
JOIN (SELECT * FROM daily UNION ALL SELECT * FROM silent) d ON d.cbsa = t.cbsa
LEFT JOIN cap ON cap.cbsa = t.cbsa

-- The loaded daily rows with the fixed manual correction: county 12091 had 103 cases
-- on 2020-04-13.
SELECT file_date, fips, country, state, county, lat, long, last_update,
       CASE WHEN fips = '12091' AND file_date = DATE '2020-04-13' THEN CAST(103 AS BIGINT)
            ELSE cases END AS cases,
       deaths, recovered, active, combined_key
FROM {{daily_report_load}}

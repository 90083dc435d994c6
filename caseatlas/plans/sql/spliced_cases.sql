-- One county case series: the series feed before 2020-03-22, the corrected daily
-- feed's US rows from that date on.
SELECT file_date, fips, state AS state_name, county AS county_name, cases, deaths, recovered, active
FROM {{case_corrections}}
WHERE country = 'US' AND file_date >= DATE '2020-03-22'
UNION ALL
SELECT file_date, fips, state_name, county_name, cases, deaths,
       CAST(0 AS BIGINT) AS recovered, CAST(0 AS BIGINT) AS active
FROM {{county_series_load}}
WHERE file_date < DATE '2020-03-22'

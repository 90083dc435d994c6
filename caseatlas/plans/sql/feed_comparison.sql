-- Summed cases and deaths of both feeds per county code and date, and their differences.
WITH daily AS (
    SELECT fips, file_date, sum(cases) AS cases, sum(deaths) AS deaths
    FROM {{case_corrections}}
    WHERE country = 'US' AND fips NOT IN ('', 'XXXXX')
    GROUP BY fips, file_date
),
series AS (
    SELECT fips, file_date, sum(cases) AS cases, sum(deaths) AS deaths
    FROM {{county_series_load}}
    WHERE fips NOT IN ('', 'XXXXX')
    GROUP BY fips, file_date
)
SELECT fips, file_date,
       CAST(d.cases AS BIGINT) AS daily_cases, CAST(s.cases AS BIGINT) AS series_cases,
       CAST(d.cases - s.cases AS BIGINT) AS cases_difference,
       CAST(d.deaths AS BIGINT) AS daily_deaths, CAST(s.deaths AS BIGINT) AS series_deaths,
       CAST(d.deaths - s.deaths AS BIGINT) AS deaths_difference
FROM daily d FULL JOIN series s USING (fips, file_date)

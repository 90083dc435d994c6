-- For every census row, the latest date of a US daily report with cases above 0 and
-- the largest such count on that date.
WITH pos AS (
    SELECT fips, file_date, max(cases) AS cases
    FROM {{daily_report_load}}
    WHERE country = 'US' AND cases > 0
    GROUP BY fips, file_date
),
latest AS (
    SELECT fips, max(file_date) AS last_date FROM pos GROUP BY fips
)
SELECT c.fips, c.state, c.county, c.county_num = 0 AS is_state, l.last_date, p.cases AS last_cases
FROM {{census_load}} c
LEFT JOIN latest l ON l.fips = c.fips
LEFT JOIN pos p ON p.fips = l.fips AND p.file_date = l.last_date

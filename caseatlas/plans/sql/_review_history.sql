-- Review dates (a date with an accepted layout 3-5 file) against every census code:
-- whether the code was matched in the date's batch, and its last positive US report
-- strictly before the date, with the largest count on that day.
WITH dates AS (
    SELECT DISTINCT file_date FROM {{_daily_files}} WHERE layout >= 3
),
codes AS (
    SELECT DISTINCT fips FROM {{census_load}}
),
matched AS (
    SELECT DISTINCT file_date, repaired_fips AS fips
    FROM {{_review_batch}}
    WHERE NOT unresolved AND repaired_fips IN (SELECT fips FROM codes)
),
pos AS (
    SELECT fips, file_date, max(cases) AS cases
    FROM {{daily_report_load}}
    WHERE country = 'US' AND cases > 0
    GROUP BY fips, file_date
),
grid AS (
    SELECT d.file_date, c.fips,
           EXISTS (SELECT 1 FROM matched m WHERE m.file_date = d.file_date AND m.fips = c.fips) AS matched,
           (SELECT max(p.file_date) FROM pos p WHERE p.fips = c.fips AND p.file_date < d.file_date) AS last_date
    FROM dates d CROSS JOIN codes c
)
SELECT g.file_date, g.fips, g.matched, g.last_date, p.cases AS last_cases
FROM grid g
LEFT JOIN pos p ON p.fips = g.fips AND p.file_date = g.last_date

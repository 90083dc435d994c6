-- Allowed-absence codes that excused nothing on a review date, with the reason.
WITH dates AS (
    SELECT DISTINCT file_date FROM {{_daily_files}} WHERE layout >= 3
),
allowed AS (
    SELECT DISTINCT fips FROM key_rules WHERE rule = 'allowed_absent'
),
r AS (
    SELECT d.file_date, a.fips,
           CASE WHEN a.fips NOT IN (SELECT fips FROM {{census_load}}) THEN 'not_in_census'
                WHEN h.matched THEN 'present'
                WHEN h.last_date IS NULL THEN 'never_had_cases'
           END AS reason
    FROM dates d CROSS JOIN allowed a
    LEFT JOIN {{_review_history}} h ON h.file_date = d.file_date AND h.fips = a.fips
)
SELECT file_date, fips, reason FROM r WHERE reason IS NOT NULL

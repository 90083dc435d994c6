-- Per review date, daily name overrides that no blank or placeholder record needed.
WITH dates AS (
    SELECT DISTINCT file_date FROM {{_daily_files}} WHERE layout >= 3
),
rules AS (
    SELECT DISTINCT state, county FROM key_rules WHERE rule = 'daily_override'
),
used AS (
    SELECT DISTINCT file_date, state, coalesce(county, '') AS county
    FROM {{_review_batch}} WHERE fips IS NULL OR fips = '90049'
)
SELECT d.file_date, r.state, r.county
FROM dates d CROSS JOIN rules r
WHERE NOT EXISTS (SELECT 1 FROM used u
                  WHERE u.file_date = d.file_date AND u.state = r.state AND u.county = r.county)

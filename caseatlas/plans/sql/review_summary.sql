-- Per review date: census rows, matched records and codes, 4-character codes, and
-- census codes absent that day with no positive report before it.
WITH dates AS (
    SELECT DISTINCT file_date FROM {{_daily_files}} WHERE layout >= 3
),
resolved AS (
    SELECT * FROM {{_review_batch}} WHERE NOT unresolved
),
matched AS (
    SELECT file_date, count(*) AS matched_rows, count(DISTINCT repaired_fips) AS matched_keys
    FROM resolved WHERE repaired_fips IN (SELECT fips FROM {{census_load}})
    GROUP BY file_date
),
unpadded AS (
    SELECT file_date, count(*) FILTER (WHERE length(fips) = 4) AS unpadded
    FROM resolved GROUP BY file_date
),
never AS (
    SELECT file_date, count(*) AS n
    FROM {{_review_history}} WHERE NOT matched AND last_date IS NULL
    GROUP BY file_date
)
SELECT d.file_date, (SELECT count(*) FROM {{census_load}}) AS census_keys,
       coalesce(m.matched_rows, 0) AS matched_rows, coalesce(m.matched_keys, 0) AS matched_keys,
       coalesce(u.unpadded, 0) AS unpadded, coalesce(n.n, 0) AS absent_without_cases
FROM dates d
LEFT JOIN matched m ON m.file_date = d.file_date
LEFT JOIN unpadded u ON u.file_date = d.file_date
LEFT JOIN never n ON n.file_date = d.file_date

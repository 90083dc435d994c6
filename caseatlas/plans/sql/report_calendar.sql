-- Distinct report dates of the area table, newest at position 0, positions 0-420 kept.
SELECT file_date, position
FROM (
    SELECT file_date, CAST(row_number() OVER (ORDER BY file_date DESC) - 1 AS INTEGER) AS position
    FROM (SELECT DISTINCT file_date FROM {{area_daily}} WHERE file_date IS NOT NULL)
)
WHERE position <= 420

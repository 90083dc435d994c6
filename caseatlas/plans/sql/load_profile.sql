-- Rows loaded per date of the daily table, with the latest loaded date.
SELECT file_date, count(*) AS rows, max(file_date) OVER () AS latest_file_date
FROM {{daily_report_load}}
GROUP BY file_date

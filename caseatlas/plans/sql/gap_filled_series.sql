-- Per area, one row for every calendar date from its first report to the newest date:
-- the area's row of that date, or else its latest earlier row carried forward.
WITH a AS (
    SELECT * FROM {{area_daily}} WHERE file_date IS NOT NULL
),
cal AS (
    SELECT file_date, CAST(row_number() OVER (ORDER BY file_date DESC) - 1 AS INTEGER) AS position
    FROM (SELECT DISTINCT file_date FROM a)
),
grid AS (
    SELECT f.area_kind, f.geoid, c.file_date, c.position
    FROM (SELECT area_kind, geoid, min(file_date) AS first_date FROM a GROUP BY area_kind, geoid) f
    JOIN cal c ON c.file_date >= f.first_date
)
SELECT g.area_kind, g.geoid, g.file_date, g.position, a.file_date <> g.file_date AS is_filled,
       a.area_name, a.area_type, a.population, a.cases, a.deaths, a.num_hospitals, a.licensed_beds,
       a.staffed_beds, a.icu_beds, a.combined_bed_utilization
FROM grid g
ASOF JOIN a ON a.area_kind = g.area_kind AND a.geoid = g.geoid AND a.file_date <= g.file_date

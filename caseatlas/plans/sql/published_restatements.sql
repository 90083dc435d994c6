-- Numbers of earlier exports that differ from the current gap-filled series. Item i of a
-- history belongs to the i-th report date before the export's own date.
WITH features AS (
    SELECT export_name, TRY_CAST(left(export_name, 10) AS DATE) AS exported, line_no, feature,
           CASE WHEN feature ->> '$.properties.area_type' = 'County' THEN 'county' ELSE 'metro' END AS area_kind,
           coalesce(feature ->> '$.properties.id', feature ->> '$.properties.GEOID') AS geoid
    FROM published_features
),
last_features AS (
    SELECT * FROM features WHERE geoid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_name, area_kind, geoid ORDER BY line_no DESC) = 1
),
days AS (SELECT DISTINCT file_date FROM {{area_daily}} WHERE file_date IS NOT NULL),
slots AS (
    SELECT export_name, exported AS file_date, 0 AS item FROM (SELECT DISTINCT export_name, exported FROM features)
    UNION ALL
    SELECT export_name, file_date, row_number() OVER (PARTITION BY export_name ORDER BY file_date DESC) AS item
    FROM (SELECT DISTINCT export_name, exported FROM features) JOIN days ON file_date < exported
),
texts AS (
    SELECT f.export_name, f.area_kind, f.geoid, s.file_date,
           CASE WHEN item = 0 THEN feature ->> '$.properties.cases'
                ELSE feature -> '$.properties.cases_history' ->> CAST(item - 1 AS INTEGER) END AS cases,
           CASE WHEN item = 0 THEN feature ->> '$.properties.deaths'
                ELSE feature -> '$.properties.deaths_history' ->> CAST(item - 1 AS INTEGER) END AS deaths
    FROM last_features f JOIN slots s USING (export_name)
    WHERE item <= greatest(coalesce(json_array_length(feature, '$.properties.cases_history'), 0),
                           coalesce(json_array_length(feature, '$.properties.deaths_history'), 0))
)
SELECT t.export_name, t.area_kind, t.geoid, t.file_date,
       CAST(CAST(t.cases AS DOUBLE) AS BIGINT) AS published_cases, g.cases AS current_cases,
       CAST(CAST(t.deaths AS DOUBLE) AS BIGINT) AS published_deaths, g.deaths AS current_deaths
FROM texts t
LEFT JOIN {{gap_filled_series}} g ON g.area_kind = t.area_kind AND g.geoid = t.geoid AND g.file_date = t.file_date
WHERE (t.cases IS NOT NULL AND CAST(t.cases AS DOUBLE) IS DISTINCT FROM g.cases)
   OR (t.deaths IS NOT NULL AND CAST(t.deaths AS DOUBLE) IS DISTINCT FROM g.deaths)

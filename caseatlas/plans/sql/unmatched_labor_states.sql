-- States, except PR, with a metro-type labor area that is not a census metro.
WITH areas AS (
    SELECT DISTINCT trim(area_code) AS area_id FROM labor_area_sheet WHERE length(trim(area_code)) = 5
),
metro_ids AS (
    SELECT DISTINCT CAST(cbsa AS VARCHAR) AS area_id FROM metro_delineation
    WHERE lsad IN ('Metropolitan Statistical Area', 'Micropolitan Statistical Area')
)
SELECT DISTINCT s.state_abbr
FROM labor_area_sheet s
JOIN areas a ON a.area_id = trim(s.area_code)
WHERE a.area_id NOT IN (SELECT area_id FROM metro_ids) AND s.state_abbr <> 'PR'

-- Each labor area as a census metro, a town-allocated area, or ignored.
WITH areas AS (SELECT DISTINCT trim(area_code) AS area_id FROM labor_area_sheet),
metro_ids AS (
    SELECT DISTINCT CAST(cbsa AS VARCHAR) AS area_id FROM metro_delineation
    WHERE lsad IN ('Metropolitan Statistical Area', 'Micropolitan Statistical Area')
),
matched AS (
    SELECT area_id, 'census_msa' AS match_type FROM areas WHERE area_id IN (SELECT area_id FROM metro_ids)
    UNION
    SELECT DISTINCT area_id, 'allocate_county_or_town' FROM town_shares
)
SELECT area_id, match_type FROM matched
UNION
SELECT area_id, 'ignore' FROM areas WHERE area_id NOT IN (SELECT area_id FROM matched)

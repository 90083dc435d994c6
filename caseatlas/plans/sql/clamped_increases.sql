-- Daily new cases and deaths per area and date: totals with NULL and negatives read as
-- 0, differenced in date order and floored at 0; the first row's increase is its total.
WITH v AS (
    SELECT area_kind, geoid, file_date,
           greatest(coalesce(cases, 0), 0) AS vc, greatest(coalesce(deaths, 0), 0) AS vd
    FROM {{gap_filled_series}}
)
SELECT area_kind, geoid, file_date,
       CAST(greatest(vc - coalesce(lag(vc) OVER w, 0), 0) AS BIGINT) AS increase,
       CAST(greatest(vd - coalesce(lag(vd) OVER w, 0), 0) AS BIGINT) AS deaths_increase
FROM v
WINDOW w AS (PARTITION BY area_kind, geoid ORDER BY file_date)

-- Mean daily new cases over (d-7, d] and (d-14, d-7] per area and date, dividing by the
-- rows present; an observed row followed by a carried-forward row counts as 0.
WITH s AS (
    SELECT g.area_kind, g.geoid, g.file_date, g.is_filled, i.increase
    FROM {{gap_filled_series}} g
    JOIN {{clamped_increases}} i USING (area_kind, geoid, file_date)
),
b AS (
    SELECT *,
           CASE WHEN NOT is_filled
                     AND coalesce(lead(is_filled) OVER (PARTITION BY area_kind, geoid ORDER BY file_date), false)
                THEN 0.0 ELSE CAST(increase AS DOUBLE) END AS base
    FROM s
)
SELECT area_kind, geoid, file_date,
       avg(base) OVER (PARTITION BY area_kind, geoid ORDER BY file_date
                       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS current_week_avg,
       avg(base) OVER (PARTITION BY area_kind, geoid ORDER BY file_date
                       RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING)
           AS prior_week_avg
FROM b

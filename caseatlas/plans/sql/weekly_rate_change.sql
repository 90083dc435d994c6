-- Week-over-week change in new cases, walking each area from its newest date back to
-- the first stop; an observed row followed by a carried-forward row counts as 0.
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
),
m AS (
    SELECT area_kind, geoid, file_date,
           avg(base) OVER (PARTITION BY area_kind, geoid ORDER BY file_date
                           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS cur,
           avg(base) OVER (PARTITION BY area_kind, geoid ORDER BY file_date
                           RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING) AS prior,
           count(*) OVER (PARTITION BY area_kind, geoid ORDER BY file_date
                          RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING) > 0
               AS has_week,
           count(*) OVER (PARTITION BY area_kind, geoid ORDER BY file_date
                          RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 14 DAYS PRECEDING) > 0
               AS has_two
    FROM b
),
stops AS (
    SELECT *,
           max(CASE WHEN NOT has_week OR NOT has_two OR prior < 1 THEN file_date END)
               OVER (PARTITION BY area_kind, geoid) AS last_stop
    FROM m
),
v AS (
    SELECT area_kind, geoid, file_date,
           CASE WHEN file_date > last_stop
                    THEN CAST(printf('%.2f', cur / prior - 1) AS DOUBLE) + 0.0
                WHEN file_date = last_stop AND has_week AND NOT has_two THEN 1.0
           END AS new_rate_change
    FROM stops
)
SELECT area_kind, geoid, file_date, new_rate_change FROM v WHERE new_rate_change IS NOT NULL

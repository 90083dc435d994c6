-- Daily change as users see it: NULL unless today's total is above 0; today minus
-- yesterday when yesterday's total is above 0; otherwise today's total.
SELECT area_kind, geoid, file_date,
       CAST(CASE WHEN cases > 0 THEN
                CASE WHEN lag(cases) OVER w > 0 THEN cases - lag(cases) OVER w ELSE cases END
            END AS BIGINT) AS increase,
       CAST(CASE WHEN deaths > 0 THEN
                CASE WHEN lag(deaths) OVER w > 0 THEN deaths - lag(deaths) OVER w ELSE deaths END
            END AS BIGINT) AS deaths_increase
FROM {{gap_filled_series}}
WINDOW w AS (PARTITION BY area_kind, geoid ORDER BY file_date)

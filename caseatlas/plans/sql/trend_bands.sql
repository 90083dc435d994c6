-- Each week-over-week change banded from fastest growth (1) to fastest decline (5);
-- exactly 0 gets no band.
SELECT area_kind, geoid, file_date, new_rate_change,
       CAST(CASE WHEN new_rate_change = 0 THEN NULL
                 WHEN new_rate_change > 0.5 THEN 1
                 WHEN new_rate_change > 0.1 THEN 2
                 WHEN new_rate_change > -0.1 THEN 3
                 WHEN new_rate_change > -0.5 THEN 4
                 ELSE 5 END AS INTEGER) AS band
FROM {{weekly_rate_change}}

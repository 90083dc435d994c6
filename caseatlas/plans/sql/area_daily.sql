-- Metro daily rows stacked on county daily rows.
SELECT * FROM {{metro_daily}}
UNION ALL
SELECT * FROM {{county_daily}}

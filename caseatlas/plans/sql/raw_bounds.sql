-- Zero-seeded minimum and maximum of the six stored metrics over every area's rows at
-- calendar positions 0-420; a metric with no value at all has no row.
WITH g AS (
    SELECT * FROM {{gap_filled_series}} WHERE position <= 420
),
v AS (
    SELECT 'population' AS metric, CAST(population AS DOUBLE) AS x FROM g
    UNION ALL SELECT 'cases', CAST(cases AS DOUBLE) FROM g
    UNION ALL SELECT 'deaths', CAST(deaths AS DOUBLE) FROM g
    UNION ALL SELECT 'hospitals', CAST(num_hospitals AS DOUBLE) FROM g
    UNION ALL SELECT 'hospital_beds', CAST(staffed_beds AS DOUBLE) FROM g
    UNION ALL SELECT 'icu_beds', CAST(icu_beds AS DOUBLE) FROM g
)
SELECT metric, least(0.0, min(x)) AS min, greatest(0.0, max(x)) AS max
FROM v
GROUP BY metric
HAVING count(x) > 0

-- The first 25 areas by new cases per 10,000 people on the newest date, largest first,
-- NULLs last, ties by area kind then id.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY increase_per_10k_people DESC NULLS LAST, area_kind, geoid)
                AS INTEGER) AS rank,
           area_kind, geoid, area_name, CAST(increase_per_10k_people AS DOUBLE) AS value
    FROM {{snapshot_on_date}}
)
WHERE rank <= 25

-- Cases of every area and date scored in [0, 1] on a log scale between 0 and the
-- table-wide maximum of cases; 0 or no value gets no score, a negative value 0.
WITH g AS (
    SELECT area_kind, geoid, file_date, CAST(cases AS DOUBLE) AS value FROM {{gap_filled_series}}
),
hi AS (
    SELECT max FROM {{raw_bounds}} WHERE metric = 'cases'
),
s AS (
    SELECT g.*, ln(g.value + 1) AS vs, ln((SELECT max FROM hi) + 1) AS his, 0.0 AS los FROM g
)
SELECT area_kind, geoid, file_date, value,
       CASE WHEN value IS NULL OR value = 0 THEN NULL
            WHEN value < 0 THEN 0.0
            WHEN vs <= los THEN 0.0
            WHEN vs >= his THEN 1.0
            ELSE (vs - los) / (his - los) END AS score
FROM s

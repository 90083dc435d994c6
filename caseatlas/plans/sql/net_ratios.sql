-- The six ratios behind the published bounds: totals with NULL and negatives read as 0,
-- the clamped increase, the area's newest population and beds, and beds loaded with
-- cases net of deaths; NULL unless numerator and denominator are above 0.
WITH s AS (
    SELECT g.area_kind, g.geoid, g.file_date,
           greatest(coalesce(g.cases, 0), 0) AS c, greatest(coalesce(g.deaths, 0), 0) AS d,
           i.increase AS inc,
           coalesce(max_by(g.population, g.file_date) OVER a, 0) AS pop,
           coalesce(max_by(g.staffed_beds, g.file_date) OVER a, 0) AS staffed,
           coalesce(max_by(g.icu_beds, g.file_date) OVER a, 0) AS icu
    FROM {{gap_filled_series}} g
    JOIN {{clamped_increases}} i USING (area_kind, geoid, file_date)
    WINDOW a AS (PARTITION BY g.area_kind, g.geoid)
)
SELECT area_kind, geoid, file_date,
       CASE WHEN c > 0 AND pop > 0 THEN CAST(c AS DOUBLE) / (CAST(pop AS DOUBLE) / 10000.0) END
           AS cases_per_10k_people,
       CASE WHEN d > 0 AND pop > 0 THEN CAST(d AS DOUBLE) / (CAST(pop AS DOUBLE) / 10000.0) END
           AS deaths_per_10k_people,
       CASE WHEN inc > 0 AND pop > 0 THEN CAST(inc AS DOUBLE) / (CAST(pop AS DOUBLE) / 10000.0) END
           AS increase_per_10k_people,
       CASE WHEN c - d > 0 AND staffed > 0 THEN CAST(c - d AS DOUBLE) / CAST(staffed AS DOUBLE) END
           AS cases_per_bed,
       CASE WHEN c - d > 0 AND icu > 0 THEN CAST(c - d AS DOUBLE) / CAST(icu AS DOUBLE) END
           AS cases_per_icu_bed,
       CASE WHEN c >= 20 AND d > 0 THEN CAST(d AS DOUBLE) / CAST(c AS DOUBLE) END AS deaths_per_case
FROM s

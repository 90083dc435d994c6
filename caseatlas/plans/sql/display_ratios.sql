-- The seven ratios shown to users per area and date, over the row's own values and the
-- signed increase; NULL unless the numerator is known and the denominator above 0.
SELECT g.area_kind, g.geoid, g.file_date,
       CASE WHEN g.cases IS NOT NULL AND g.population > 0
            THEN CAST(g.cases AS DOUBLE) / (CAST(g.population AS DOUBLE) / 10000.0) END
           AS cases_per_10k_people,
       CASE WHEN g.deaths IS NOT NULL AND g.population > 0
            THEN CAST(g.deaths AS DOUBLE) / (CAST(g.population AS DOUBLE) / 10000.0) END
           AS deaths_per_10k_people,
       CASE WHEN i.increase IS NOT NULL AND g.population > 0
            THEN CAST(i.increase AS DOUBLE) / (CAST(g.population AS DOUBLE) / 10000.0) END
           AS increase_per_10k_people,
       CASE WHEN g.cases IS NOT NULL AND g.staffed_beds > 0
            THEN CAST(g.cases AS DOUBLE) / CAST(g.staffed_beds AS DOUBLE) END AS cases_per_bed,
       CASE WHEN g.cases IS NOT NULL AND g.icu_beds > 0
            THEN CAST(g.cases AS DOUBLE) / CAST(g.icu_beds AS DOUBLE) END AS cases_per_icu_bed,
       CASE WHEN g.deaths IS NOT NULL AND g.cases > 19
            THEN CAST(g.deaths AS DOUBLE) / CAST(g.cases AS DOUBLE) END AS deaths_per_case,
       CASE WHEN i.increase IS NOT NULL AND g.icu_beds > 0
            THEN CAST(i.increase AS DOUBLE) / CAST(g.icu_beds AS DOUBLE) END AS increase_per_icu_bed
FROM {{gap_filled_series}} g
JOIN {{signed_increases}} i USING (area_kind, geoid, file_date)

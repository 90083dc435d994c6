-- Every area's values on the newest calendar date; static fields from its newest row,
-- date-dependent fields NULL when the area has no row that day.
WITH g AS (
    SELECT * FROM {{gap_filled_series}}
),
day AS (
    SELECT max(file_date) AS d FROM g
),
static AS (
    SELECT area_kind, geoid, area_name, area_type, population, num_hospitals, staffed_beds, icu_beds
    FROM g WHERE position = 0
),
dated AS (
    SELECT g.area_kind, g.geoid, g.cases, g.deaths, s.increase, s.deaths_increase, w.new_rate_change,
           r.cases_per_10k_people, r.deaths_per_10k_people, r.increase_per_10k_people,
           r.deaths_per_case, r.cases_per_bed, r.cases_per_icu_bed, r.increase_per_icu_bed
    FROM g
    JOIN {{signed_increases}} s USING (area_kind, geoid, file_date)
    JOIN {{display_ratios}} r USING (area_kind, geoid, file_date)
    LEFT JOIN {{weekly_rate_change}} w USING (area_kind, geoid, file_date)
    WHERE g.file_date = (SELECT d FROM day)
)
SELECT st.area_kind, st.geoid, st.area_name, st.area_type, st.population, st.num_hospitals,
       st.staffed_beds, st.icu_beds, (SELECT d FROM day) AS file_date, dt.cases, dt.deaths,
       dt.increase, dt.deaths_increase, dt.new_rate_change, dt.cases_per_10k_people,
       dt.deaths_per_10k_people, dt.increase_per_10k_people, dt.deaths_per_case, dt.cases_per_bed,
       dt.cases_per_icu_bed, dt.increase_per_icu_bed
FROM static st
LEFT JOIN dated dt ON dt.area_kind = st.area_kind AND dt.geoid = st.geoid

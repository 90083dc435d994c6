-- Records of the accepted latest daily files: fields mapped by layout, with the
-- matching name override, the repaired county code and whether the code is unresolved.
WITH split AS (
    SELECT f.file_date, f.layout,
           list_transform(regexp_extract_all(',' || r.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda x: CASE WHEN x = '' THEN NULL
                                    WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"')
                                    ELSE x END) AS c
    FROM report_lines r
    JOIN {{_daily_files}} f ON f.file_path = r.file_path AND f.fetched_at = r.fetched_at
    WHERE r.line_no > 1
),
fields AS (
    SELECT file_date, layout,
           CASE WHEN layout >= 3 THEN c[1] END AS fips,
           CASE WHEN layout >= 3 THEN c[2] END AS county,
           CASE WHEN layout <= 2 THEN c[1] ELSE c[3] END AS state,
           CASE WHEN layout <= 2 THEN c[2] ELSE c[4] END AS country,
           CASE WHEN layout = 2 THEN c[7] WHEN layout >= 3 THEN c[6] END AS lat,
           CASE WHEN layout = 2 THEN c[8] WHEN layout >= 3 THEN c[7] END AS long,
           CASE WHEN layout <= 2 THEN c[3] ELSE c[5] END AS last_update_text,
           CASE WHEN layout <= 2 THEN c[4] ELSE c[8] END AS cases_text,
           CASE WHEN layout <= 2 THEN c[5] ELSE c[9] END AS deaths_text,
           CASE WHEN layout <= 2 THEN c[6] ELSE c[10] END AS recovered_text,
           CASE WHEN layout >= 3 THEN c[11] END AS active_text,
           CASE WHEN layout >= 3 THEN c[12] END AS combined_key
    FROM split
),
overrides AS (
    SELECT state AS o_state, county AS o_county, min(fips) AS o_fips
    FROM key_rules WHERE rule = 'daily_override'
    GROUP BY state, county
),
resolved AS (
    SELECT f.*, o.o_fips,
           (f.country = 'US' AND f.layout >= 3) AS repairable,
           (f.fips IS NULL OR f.fips = '90049') AS placeholder
    FROM fields f
    LEFT JOIN overrides o ON o.o_state = f.state AND o.o_county = coalesce(f.county, '')
)
SELECT *,
       CASE WHEN repairable AND placeholder AND o_fips IS NOT NULL THEN o_fips
            WHEN repairable AND NOT placeholder AND length(fips) = 4 THEN '0' || fips
            ELSE fips END AS repaired_fips,
       placeholder AND o_fips IS NULL AS unresolved
FROM resolved

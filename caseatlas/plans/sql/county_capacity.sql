-- Hospital count, bed sums and licensed-bed-weighted utilization per county code.
WITH h AS (
    SELECT objectid, fips, county_name, state_name,
           COALESCE(TRY_CAST(trim(num_licensed_beds) AS BIGINT),
                    CAST(trunc(TRY_CAST(trim(num_licensed_beds) AS DECIMAL(38, 10))) AS BIGINT)) AS lic,
           COALESCE(TRY_CAST(trim(num_staffed_beds) AS BIGINT),
                    CAST(trunc(TRY_CAST(trim(num_staffed_beds) AS DECIMAL(38, 10))) AS BIGINT)) AS staffed,
           COALESCE(TRY_CAST(trim(num_icu_beds) AS BIGINT),
                    CAST(trunc(TRY_CAST(trim(num_icu_beds) AS DECIMAL(38, 10))) AS BIGINT)) AS icu,
           TRY_CAST(trim(bed_utilization) AS DOUBLE) AS util
    FROM hospitals
)
SELECT fips,
       min_by({'c': county_name, 's': state_name},
              {'incomplete': county_name IS NULL OR state_name IS NULL, 'id': objectid}).c AS county_name,
       min_by({'c': county_name, 's': state_name},
              {'incomplete': county_name IS NULL OR state_name IS NULL, 'id': objectid}).s AS state_name,
       CAST(count(*) AS BIGINT) AS num_hospitals,
       CAST(sum(lic) AS BIGINT) AS licensed_beds,
       CAST(sum(staffed) AS BIGINT) AS staffed_beds,
       CAST(sum(icu) AS BIGINT) AS icu_beds,
       CASE WHEN sum(lic) FILTER (WHERE util IS NOT NULL AND lic IS NOT NULL) <> 0
            THEN sum(util * lic) FILTER (WHERE util IS NOT NULL AND lic IS NOT NULL)
                 / sum(lic) FILTER (WHERE util IS NOT NULL AND lic IS NOT NULL)
       END AS combined_bed_utilization
FROM h
GROUP BY fips

-- One typed row per hospital: blank measures become NULL, bed counts whole numbers.
SELECT CAST(objectid AS BIGINT) AS objectid, x, y, hospital_name, hospital_type, hq_address,
       hq_address1, hq_city, hq_state, hq_zip_code, county_name, state_name, state_fips,
       cnty_fips, fips,
       CAST(trunc(TRY_CAST(NULLIF(trim(num_licensed_beds), '') AS DECIMAL(38, 10))) AS BIGINT)
           AS num_licensed_beds,
       CAST(trunc(TRY_CAST(NULLIF(trim(num_staffed_beds), '') AS DECIMAL(38, 10))) AS BIGINT)
           AS num_staffed_beds,
       CAST(trunc(TRY_CAST(NULLIF(trim(num_icu_beds), '') AS DECIMAL(38, 10))) AS BIGINT)
           AS num_icu_beds,
       TRY_CAST(NULLIF(trim(bed_utilization), '') AS DOUBLE) AS bed_utilization,
       CAST(trunc(TRY_CAST(NULLIF(trim(potential_increase_in_bed_capac), '') AS DECIMAL(38, 10)))
            AS BIGINT) AS potential_increase_in_bed_capac
FROM hospitals

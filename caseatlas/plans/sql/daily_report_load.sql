-- Every record of the latest copy of each daily file with a known header, fields
-- mapped by layout, counts read leniently and US county codes repaired.
SELECT file_date, repaired_fips AS fips,
       country, state, county, lat, long,
       CAST(CASE
           WHEN regexp_full_match(last_update_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN try_strptime(last_update_text, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(last_update_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN try_strptime(last_update_text, '%Y-%m-%dT%H:%M:%S')
           WHEN regexp_full_match(last_update_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
               THEN try_strptime(last_update_text, '%m/%d/%Y %H:%M')
           WHEN regexp_full_match(last_update_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}')
               THEN try_strptime(last_update_text, '%m/%d/%y %H:%M')
       END AS TIMESTAMP) AS last_update,
       CASE WHEN regexp_full_match(trim(cases_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(cases_text) AS DOUBLE))
            THEN TRY_CAST(trunc(TRY_CAST(trim(cases_text) AS DOUBLE)) AS BIGINT) END AS cases,
       CASE WHEN regexp_full_match(trim(deaths_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(deaths_text) AS DOUBLE))
            THEN TRY_CAST(trunc(TRY_CAST(trim(deaths_text) AS DOUBLE)) AS BIGINT) END AS deaths,
       CASE WHEN regexp_full_match(trim(recovered_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(recovered_text) AS DOUBLE))
            THEN TRY_CAST(trunc(TRY_CAST(trim(recovered_text) AS DOUBLE)) AS BIGINT) END AS recovered,
       CASE WHEN regexp_full_match(trim(active_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(active_text) AS DOUBLE))
            THEN TRY_CAST(trunc(TRY_CAST(trim(active_text) AS DOUBLE)) AS BIGINT) END AS active,
       combined_key
FROM {{_daily_records}}

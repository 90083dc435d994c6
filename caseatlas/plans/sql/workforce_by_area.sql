-- Providers and other at-risk health-care workers per employment area.
WITH e AS (
    SELECT area, occ_code,
           CASE WHEN trim(tot_emp) = '**' THEN NULL
                ELSE COALESCE(TRY_CAST(trim(tot_emp) AS BIGINT),
                              CAST(trunc(TRY_CAST(trim(tot_emp) AS DECIMAL(38, 10))) AS BIGINT)) END AS tot
    FROM oes_employment
),
providers AS (
    SELECT * FROM (VALUES ('29-1022'), ('29-1071'), ('29-1081'), ('29-1171'), ('29-1211'), ('29-1215'),
                          ('29-1216'), ('29-1218'), ('29-1221'), ('29-1228'), ('29-1248')) t(occ_code)
),
others AS (
    SELECT * FROM (VALUES ('29-1126'), ('29-1141'), ('29-1151'), ('29-1161'), ('29-2061')) t(occ_code)
)
SELECT area AS area_id,
       CAST(sum(CASE WHEN occ_code IN (SELECT occ_code FROM providers) THEN tot ELSE 0 END) AS BIGINT)
           AS num_providers,
       CAST(sum(CASE WHEN occ_code IN (SELECT occ_code FROM others) THEN tot ELSE 0 END) AS BIGINT)
           AS num_other_at_risk
FROM e
WHERE occ_code IN (SELECT occ_code FROM providers) OR occ_code IN (SELECT occ_code FROM others)
GROUP BY area

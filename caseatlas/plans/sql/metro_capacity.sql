-- Hospital count, bed sums and weighted utilization per census metro over its member counties.
WITH h AS (
    SELECT fips,
           COALESCE(TRY_CAST(trim(num_licensed_beds) AS BIGINT),
                    CAST(trunc(TRY_CAST(trim(num_licensed_beds) AS DECIMAL(38, 10))) AS BIGINT)) AS lic,
           COALESCE(TRY_CAST(trim(num_staffed_beds) AS BIGINT),
                    CAST(trunc(TRY_CAST(trim(num_staffed_beds) AS DECIMAL(38, 10))) AS BIGINT)) AS staffed,
           COALESCE(TRY_CAST(trim(num_icu_beds) AS BIGINT),
                    CAST(trunc(TRY_CAST(trim(num_icu_beds) AS DECIMAL(38, 10))) AS BIGINT)) AS icu,
           TRY_CAST(trim(bed_utilization) AS DOUBLE) AS util
    FROM hospitals
),
metros AS (
    SELECT CAST(cbsa AS INTEGER) AS cbsa, min(name) AS msa_name
    FROM metro_delineation
    WHERE lsad IN ('Metropolitan Statistical Area', 'Micropolitan Statistical Area')
    GROUP BY 1
),
members AS (
    SELECT DISTINCT CAST(cbsa AS INTEGER) AS cbsa, stcou AS fips
    FROM metro_delineation WHERE lsad = 'County or equivalent'
    UNION
    SELECT 39300, '90044'
)
SELECT m.cbsa, m.msa_name,
       CAST(count(h.fips) AS BIGINT) AS num_hospitals,
       CAST(sum(h.lic) AS BIGINT) AS licensed_beds,
       CAST(sum(h.staffed) AS BIGINT) AS staffed_beds,
       CAST(sum(h.icu) AS BIGINT) AS icu_beds,
       CASE WHEN sum(h.lic) FILTER (WHERE h.util IS NOT NULL AND h.lic IS NOT NULL) <> 0
            THEN sum(h.util * h.lic) FILTER (WHERE h.util IS NOT NULL AND h.lic IS NOT NULL)
                 / sum(h.lic) FILTER (WHERE h.util IS NOT NULL AND h.lic IS NOT NULL)
       END AS combined_bed_utilization
FROM metros m
LEFT JOIN members c ON c.cbsa = m.cbsa
LEFT JOIN h ON h.fips = c.fips
GROUP BY m.cbsa, m.msa_name

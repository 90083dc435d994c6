-- One row per review date: the summary counts and the size of every finding table.
SELECT s.file_date, s.census_keys, s.matched_rows, s.matched_keys, s.unpadded,
       s.absent_without_cases,
       CAST(coalesce(u.n, 0) AS BIGINT) AS unresolved,
       CAST(coalesce(k.n, 0) AS BIGINT) AS unknown,
       CAST(coalesce(d.n, 0) AS BIGINT) AS dropped,
       CAST(coalesce(a.n, 0) AS BIGINT) AS stale_allowances,
       CAST(coalesce(o.n, 0) AS BIGINT) AS unused_overrides,
       CAST(coalesce(r.n, 0) AS BIGINT) AS unexpected_recovered
FROM {{review_summary}} s
LEFT JOIN (SELECT file_date, sum(rows) AS n FROM {{unresolved_keys}} GROUP BY file_date) u
    ON u.file_date = s.file_date
LEFT JOIN (SELECT file_date, sum(rows) AS n FROM {{unknown_keys}} GROUP BY file_date) k
    ON k.file_date = s.file_date
LEFT JOIN (SELECT file_date, count(*) AS n FROM {{dropped_counties}} GROUP BY file_date) d
    ON d.file_date = s.file_date
LEFT JOIN (SELECT file_date, count(*) AS n FROM {{stale_allowlist}} GROUP BY file_date) a
    ON a.file_date = s.file_date
LEFT JOIN (SELECT file_date, count(*) AS n FROM {{unused_overrides}} GROUP BY file_date) o
    ON o.file_date = s.file_date
LEFT JOIN (SELECT file_date, count(*) AS n FROM {{unexpected_recovered}} GROUP BY file_date) r
    ON r.file_date = s.file_date

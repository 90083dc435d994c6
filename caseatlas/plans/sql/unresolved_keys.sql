-- Per file date, the blank or placeholder codes that no name override resolves.
SELECT file_date, state, county, fips, count(*) AS rows
FROM {{_review_batch}}
WHERE unresolved
GROUP BY file_date, state, county, fips

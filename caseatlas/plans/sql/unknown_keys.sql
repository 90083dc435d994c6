-- Per file date, repaired codes that are no census code, no ignored code and outside
-- the text range '72000'-'99999'.
SELECT file_date, repaired_fips AS fips, state, county, count(*) AS rows
FROM {{_review_batch}}
WHERE NOT unresolved
  AND NOT (repaired_fips BETWEEN '72000' AND '99999')
  AND repaired_fips NOT IN (SELECT fips FROM {{census_load}})
  AND repaired_fips NOT IN (SELECT fips FROM key_rules WHERE rule = 'ignored')
GROUP BY file_date, repaired_fips, state, county

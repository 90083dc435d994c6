-- Census counties absent from a review date's batch after a positive report before it,
-- unless listed as allowed to be absent.
SELECT h.file_date, h.fips, c.state, c.county, h.last_date, h.last_cases
FROM {{_review_history}} h
JOIN {{census_load}} c ON c.fips = h.fips
WHERE NOT h.matched AND h.last_date IS NOT NULL
  AND h.fips NOT IN (SELECT fips FROM key_rules WHERE rule = 'allowed_absent')

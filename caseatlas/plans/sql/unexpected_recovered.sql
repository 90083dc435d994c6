-- Batch records whose recoveries, read strictly as digits, are above 0.
SELECT file_date, CASE WHEN NOT unresolved THEN repaired_fips END AS fips, state, county,
       CAST(trim(recovered_text) AS BIGINT) AS recovered
FROM {{_review_batch}}
WHERE regexp_full_match(trim(recovered_text), '-?[0-9]+')
  AND CAST(trim(recovered_text) AS BIGINT) > 0

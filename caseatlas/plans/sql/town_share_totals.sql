-- Sum of town population shares and number of town rows per labor area.
SELECT area_id, sum(share) AS total_share, CAST(count(*) AS BIGINT) AS towns
FROM town_shares
GROUP BY area_id

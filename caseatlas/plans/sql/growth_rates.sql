-- Square-root-weighted log-linear growth rate of daily new cases per area: t is days
-- since the area's first date, points with no new cases are dropped, fewer than two
-- points give 0.0 and a zero denominator gives NULL.
WITH p AS (
    SELECT area_kind, geoid,
           CAST(file_date - min(file_date) OVER (PARTITION BY area_kind, geoid) AS DOUBLE) AS t,
           increase AS n
    FROM {{clamped_increases}}
),
k AS (
    SELECT area_kind, geoid,
           CASE WHEN n > 0 THEN t END AS t, CASE WHEN n > 0 THEN ln(n) END AS l,
           CASE WHEN n > 0 THEN sqrt(n) END AS w
    FROM p
),
c AS (
    SELECT area_kind, geoid, w,
           t - avg(t) OVER (PARTITION BY area_kind, geoid) AS dt,
           l - avg(l) OVER (PARTITION BY area_kind, geoid) AS dl
    FROM k
),
sums AS (
    SELECT area_kind, geoid, count(w) AS points, sum(w * dt * dl) AS num, sum(w * dt * dt) AS den
    FROM c GROUP BY area_kind, geoid
)
SELECT area_kind, geoid, CAST(points AS BIGINT) AS points,
       CASE WHEN points < 2 THEN 0.0 WHEN den <> 0 THEN num / den END AS rate
FROM sums

WITH reqs AS (
  SELECT nullif(upper(trim(x)), '') AS x, nullif(upper(trim(y)), '') AS y FROM trip_requests
), means AS (
  SELECT origin, dest, avg(dep_delay_minutes) AS dep_delay_avg
  FROM ontime_flights WHERE origin IS NOT NULL AND dest IS NOT NULL
  GROUP BY origin, dest HAVING count(dep_delay_minutes) > 0
), ranked AS (
  SELECT origin,
         CAST(row_number() OVER (PARTITION BY origin ORDER BY dep_delay_avg, dest) AS INTEGER) AS rank,
         dest, dep_delay_avg
  FROM means
)
SELECT r.origin, r.rank, r.dest, r.dep_delay_avg
FROM ranked r
WHERE r.rank <= 10 AND r.origin IN (SELECT y FROM reqs WHERE y IS NOT NULL)

WITH reqs AS (
  SELECT nullif(upper(trim(x)), '') AS x, nullif(upper(trim(y)), '') AS y FROM trip_requests
), means AS (
  SELECT origin, dest, unique_carrier, avg(arr_delay_minutes) AS arrival_delay_avg
  FROM ontime_flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND unique_carrier IS NOT NULL
  GROUP BY origin, dest, unique_carrier HAVING count(arr_delay_minutes) > 0
), ranked AS (
  SELECT origin, dest,
         CAST(row_number() OVER (PARTITION BY origin, dest ORDER BY arrival_delay_avg, unique_carrier) AS INTEGER) AS rank,
         unique_carrier, arrival_delay_avg
  FROM means
)
SELECT r.origin, r.dest, r.rank, r.unique_carrier, r.arrival_delay_avg
FROM ranked r
WHERE r.rank <= 10
  AND EXISTS (SELECT 1 FROM reqs q WHERE q.x = r.origin AND q.y = r.dest)

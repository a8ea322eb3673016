-- Each carrier's place on each route, and the places it could have given its number of flights.
WITH counted AS (
  SELECT origin, dest, unique_carrier, arr_delay_minutes FROM ontime_flights
  WHERE arr_delay_minutes IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    AND unique_carrier IS NOT NULL
), spread AS (
  SELECT origin, dest, stddev_samp(arr_delay_minutes) AS s FROM counted GROUP BY ALL
), means AS (
  SELECT origin, dest, unique_carrier, count(*) AS flights, avg(arr_delay_minutes) AS mean
  FROM counted GROUP BY ALL
), compared AS (
  SELECT a.origin, a.dest, a.unique_carrier,
         count(*) FILTER (WHERE a.mean - b.mean > 1.96 * s * sqrt(1 / a.flights + 1 / b.flights)) AS better,
         count(*) FILTER (WHERE b.mean - a.mean > 1.96 * s * sqrt(1 / a.flights + 1 / b.flights)) AS worse,
         count(*) AS carriers
  FROM means a JOIN means b USING (origin, dest) JOIN spread USING (origin, dest)
  GROUP BY ALL
)
SELECT origin, dest, unique_carrier, flights, mean AS arrival_delay_avg,
       row_number() OVER (PARTITION BY origin, dest ORDER BY mean, unique_carrier) AS rank,
       1 + better AS best_rank, carriers - worse AS worst_rank
FROM means JOIN compared USING (origin, dest, unique_carrier)

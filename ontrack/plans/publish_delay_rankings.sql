WITH m1 AS (
  SELECT origin, unique_carrier, avg(dep_delay_minutes) AS dep_delay_avg
  FROM ontime_flights WHERE origin IS NOT NULL AND unique_carrier IS NOT NULL
  GROUP BY origin, unique_carrier HAVING count(dep_delay_minutes) > 0
), r1 AS (
  SELECT origin,
         CAST(row_number() OVER (PARTITION BY origin ORDER BY dep_delay_avg, unique_carrier) AS INTEGER) AS rank,
         unique_carrier, dep_delay_avg
  FROM m1
),
m2 AS (
  SELECT origin, dest, avg(dep_delay_minutes) AS dep_delay_avg
  FROM ontime_flights WHERE origin IS NOT NULL AND dest IS NOT NULL
  GROUP BY origin, dest HAVING count(dep_delay_minutes) > 0
), r2 AS (
  SELECT origin,
         CAST(row_number() OVER (PARTITION BY origin ORDER BY dep_delay_avg, dest) AS INTEGER) AS rank,
         dest, dep_delay_avg
  FROM m2
),
m3 AS (
  SELECT origin, dest, unique_carrier, avg(arr_delay_minutes) AS arrival_delay_avg
  FROM ontime_flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND unique_carrier IS NOT NULL
  GROUP BY origin, dest, unique_carrier HAVING count(arr_delay_minutes) > 0
), r3 AS (
  SELECT origin, dest,
         CAST(row_number() OVER (PARTITION BY origin, dest ORDER BY arrival_delay_avg, unique_carrier) AS INTEGER) AS rank,
         unique_carrier, arrival_delay_avg
  FROM m3
)
SELECT 'carriers_by_origin' AS table_name, origin, CAST(NULL AS VARCHAR) AS dest, unique_carrier,
       rank, dep_delay_avg AS delay_avg FROM r1 WHERE rank <= 10
UNION ALL
SELECT 'destinations_by_origin', origin, dest, CAST(NULL AS VARCHAR), rank, dep_delay_avg
FROM r2 WHERE rank <= 10
UNION ALL
SELECT 'carriers_by_route', origin, dest, unique_carrier, rank, arrival_delay_avg
FROM r3 WHERE rank <= 10

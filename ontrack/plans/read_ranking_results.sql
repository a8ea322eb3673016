WITH means AS (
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
SELECT * FROM ranked WHERE rank <= 10

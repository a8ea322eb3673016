WITH means AS (
  SELECT origin, unique_carrier, avg(dep_delay_minutes) AS dep_delay_avg
  FROM ontime_flights WHERE origin IS NOT NULL AND unique_carrier IS NOT NULL
  GROUP BY origin, unique_carrier HAVING count(dep_delay_minutes) > 0
), ranked AS (
  SELECT origin,
         CAST(row_number() OVER (PARTITION BY origin ORDER BY dep_delay_avg, unique_carrier) AS INTEGER) AS rank,
         unique_carrier, dep_delay_avg
  FROM means
)
SELECT * FROM ranked WHERE rank <= 10

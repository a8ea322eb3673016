WITH means AS (
  SELECT unique_carrier, avg(arr_delay_minutes) AS arrival_delay_avg
  FROM ontime_flights WHERE unique_carrier IS NOT NULL
  GROUP BY unique_carrier HAVING count(arr_delay_minutes) > 0
)
SELECT CAST(row_number() OVER (ORDER BY arrival_delay_avg, unique_carrier) AS INTEGER) AS rank,
       unique_carrier, arrival_delay_avg
FROM means
ORDER BY arrival_delay_avg, unique_carrier
LIMIT 10

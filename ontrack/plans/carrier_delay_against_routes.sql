-- Each carrier's mean arrival delay beside the mean of what is usual on its routes.
WITH counted AS (
  SELECT unique_carrier, arr_delay_minutes,
         avg(arr_delay_minutes) OVER (PARTITION BY origin, dest) AS usual
  FROM ontime_flights
  WHERE arr_delay_minutes IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    AND unique_carrier IS NOT NULL
)
SELECT unique_carrier, count(*) AS flights, avg(arr_delay_minutes) AS arrival_delay_avg,
       avg(usual) AS expected_delay_avg,
       avg(arr_delay_minutes) / nullif(avg(usual), 0) AS ratio
FROM counted
GROUP BY unique_carrier

-- The ten stopovers with the least usual delay between every two airports.
WITH first_legs AS (
  SELECT origin AS x, dest AS y, avg(arr_delay_minutes) AS first_delay_avg FROM ontime_flights
  WHERE dep_time < 1200 AND arr_delay_minutes IS NOT NULL GROUP BY ALL
), second_legs AS (
  SELECT origin AS y, dest AS z, avg(arr_delay_minutes) AS second_delay_avg FROM ontime_flights
  WHERE dep_time > 1200 AND arr_delay_minutes IS NOT NULL GROUP BY ALL
), trips AS (
  SELECT *, round(first_delay_avg + second_delay_avg, 6) AS total_delay_avg
  FROM first_legs JOIN second_legs USING (y) WHERE x <> y AND y <> z
)
SELECT x, z, row_number() OVER (PARTITION BY x, z ORDER BY total_delay_avg, y) AS rank,
       y, first_delay_avg, second_delay_avg, total_delay_avg
FROM trips QUALIFY rank <= 10

-- The carrier ranking at the end of each month of loading, from the records loaded by then.
WITH cutoffs AS (
  SELECT DISTINCT CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH AS DATE) AS known_until
  FROM ontime_flights
), known AS (
  SELECT known_until, unique_carrier, arr_delay_minutes
  FROM cutoffs JOIN ontime_flights ON loaded_at AT TIME ZONE 'UTC' < known_until
  QUALIFY row_number() OVER (PARTITION BY known_until, flight_date, unique_carrier, flight_num, origin
                             ORDER BY loaded_at DESC, record_id DESC) = 1
), figures AS (
  SELECT known_until, unique_carrier, count(*) AS flights, avg(arr_delay_minutes) AS arrival_delay_avg
  FROM known GROUP BY ALL
)
SELECT *, CASE WHEN arrival_delay_avg IS NOT NULL THEN
         row_number() OVER (PARTITION BY known_until ORDER BY arrival_delay_avg NULLS LAST, unique_carrier)
       END AS rank
FROM figures

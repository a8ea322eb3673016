-- The nearest date on which a trip is possible that can't be flown as requested.
WITH valid AS (
  SELECT request_id, upper(trim(x)) AS x, upper(trim(y)) AS y, upper(trim(z)) AS z,
         CAST(try_strptime(travel_date, '%m/%d/%Y') AS DATE) AS travel_date
  FROM trip_requests
  WHERE regexp_matches(travel_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
    AND try_strptime(travel_date, '%m/%d/%Y') IS NOT NULL
    AND trim(x) <> '' AND trim(y) <> '' AND trim(z) <> ''
), first_legs AS (
  SELECT origin AS x, dest AS y, flight_date AS day, min(arr_delay_minutes) AS delay FROM ontime_flights
  WHERE dep_time < 1200 AND arr_delay_minutes IS NOT NULL GROUP BY ALL
), second_legs AS (
  SELECT origin AS y, dest AS z, flight_date - 2 AS day, min(arr_delay_minutes) AS delay FROM ontime_flights
  WHERE dep_time > 1200 AND arr_delay_minutes IS NOT NULL GROUP BY ALL
), possible AS (
  SELECT x, y, z, day, f.delay + s.delay AS total_delay FROM first_legs f JOIN second_legs s USING (y, day)
)
SELECT request_id, x, y, z, travel_date, day AS nearest_date,
       CAST(day - travel_date AS INTEGER) AS days_off, total_delay
FROM valid LEFT JOIN possible USING (x, y, z)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(day - travel_date), day) = 1
  AND day IS DISTINCT FROM travel_date

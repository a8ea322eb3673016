-- Scheduled flights for each trip request, by their carriers' delays on the route before.
WITH valid AS (
  SELECT request_id, upper(trim(x)) AS x, upper(trim(y)) AS y, upper(trim(z)) AS z,
         CAST(try_strptime(travel_date, '%m/%d/%Y') AS DATE) AS travel_date
  FROM trip_requests
  WHERE regexp_matches(travel_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
    AND try_strptime(travel_date, '%m/%d/%Y') IS NOT NULL
    AND trim(x) <> '' AND trim(y) <> '' AND trim(z) <> ''
), legs AS (
  SELECT request_id, 1 AS leg, x AS origin, y AS dest, travel_date AS date, travel_date FROM valid
  UNION ALL SELECT request_id, 2, y, z, travel_date + 2, travel_date FROM valid
), scheduled AS (
  SELECT DISTINCT request_id, leg, flight_num AS flightno, origin, dest, unique_carrier AS carrier,
         l.date, crs_dep_time, travel_date
  FROM legs l JOIN ontime_flights f USING (origin, dest)
  WHERE f.flight_date = l.date
    AND (leg = 1 AND crs_dep_time < 1200 OR leg = 2 AND crs_dep_time > 1200)
), asked AS (
  SELECT DISTINCT carrier, origin, dest, travel_date FROM scheduled
), history AS (
  SELECT a.carrier, a.origin, a.dest, travel_date, count(arr_delay_minutes) AS past_flights,
         avg(arr_delay_minutes) AS expected_delay
  FROM asked a LEFT JOIN ontime_flights f
    ON f.unique_carrier = a.carrier AND f.origin = a.origin AND f.dest = a.dest AND f.flight_date < travel_date
  GROUP BY ALL
)
SELECT request_id, leg,
       row_number() OVER (PARTITION BY request_id, leg
                          ORDER BY expected_delay NULLS LAST, crs_dep_time, carrier, flightno) AS rank,
       flightno, origin, dest, carrier, date, crs_dep_time, past_flights, expected_delay
FROM scheduled JOIN history USING (carrier, origin, dest, travel_date)
WHERE leg = 1 OR request_id IN (SELECT request_id FROM scheduled WHERE leg = 1)

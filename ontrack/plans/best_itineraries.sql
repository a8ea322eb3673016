WITH reqs AS (
  SELECT request_id,
         nullif(upper(trim(x)), '') AS x, nullif(upper(trim(y)), '') AS y,
         nullif(upper(trim(z)), '') AS z,
         CASE WHEN regexp_matches(travel_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(travel_date, '%m/%d/%Y') AS DATE) END AS travel_date
  FROM trip_requests
), valid AS (
  SELECT * FROM reqs
  WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND travel_date IS NOT NULL
), legs AS (
  SELECT flight_num AS flightno, origin, dest, unique_carrier AS carrier, flight_date AS date,
         dep_time, arr_delay_minutes AS delay
  FROM ontime_flights WHERE arr_delay_minutes IS NOT NULL
), leg1 AS (
  SELECT v.request_id, l.*, row_number() OVER (PARTITION BY v.request_id
           ORDER BY delay, dep_time, carrier, flightno) AS rn
  FROM valid v JOIN legs l
    ON l.origin = v.x AND l.dest = v.y AND l.date = v.travel_date AND l.dep_time < 1200
), leg2 AS (
  SELECT v.request_id, l.*, row_number() OVER (PARTITION BY v.request_id
           ORDER BY delay, dep_time, carrier, flightno) AS rn
  FROM valid v JOIN legs l
    ON l.origin = v.y AND l.dest = v.z AND l.date = v.travel_date + 2 AND l.dep_time > 1200
)
SELECT a.request_id, a.flightno AS first_flightno, a.carrier AS first_carrier,
       a.dep_time AS first_dep_time, a.delay AS first_delay,
       b.flightno AS second_flightno, b.carrier AS second_carrier,
       b.dep_time AS second_dep_time, b.delay AS second_delay,
       CAST(a.delay + b.delay AS INTEGER) AS total_delay
FROM leg1 a JOIN leg2 b ON a.request_id = b.request_id AND a.rn = 1 AND b.rn = 1

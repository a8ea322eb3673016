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
), flags AS (
  SELECT v.*,
    EXISTS (SELECT 1 FROM ontime_flights f
            WHERE f.origin = v.x AND f.dest = v.y AND f.flight_date = v.travel_date
              AND f.dep_time < 1200 AND f.arr_delay_minutes IS NOT NULL) AS has1,
    EXISTS (SELECT 1 FROM ontime_flights f
            WHERE f.origin = v.y AND f.dest = v.z AND f.flight_date = v.travel_date + 2
              AND f.dep_time > 1200 AND f.arr_delay_minutes IS NOT NULL) AS has2
  FROM valid v
)
SELECT request_id, 1 AS line_no,
       CASE WHEN has1 THEN x || ' -> ' || y || ' Flights'
            ELSE 'No flights found matching criteria X=' || x || '; Y=' || y || '; Z=' || z
                 || '; DATE=' || strftime(travel_date, '%Y-%m-%d') END AS caption
FROM flags
UNION ALL
SELECT request_id, 2 AS line_no, y || ' -> ' || z || ' Flights' AS caption
FROM flags WHERE has1 AND has2

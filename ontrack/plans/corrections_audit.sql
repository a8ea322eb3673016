WITH k AS (
  SELECT *,
    row_number() OVER (PARTITION BY flight_date, unique_carrier, flight_num, origin
                       ORDER BY loaded_at, record_id) AS first_pick,
    row_number() OVER (PARTITION BY flight_date, unique_carrier, flight_num, origin
                       ORDER BY loaded_at DESC, record_id DESC) AS last_pick
  FROM ontime_flights
)
SELECT flight_date, unique_carrier, flight_num, origin, CAST(count(*) AS BIGINT) AS copies,
       min(loaded_at) AT TIME ZONE 'UTC' AS first_loaded_at,
       max(loaded_at) AT TIME ZONE 'UTC' AS last_loaded_at,
       max(CASE WHEN first_pick = 1 THEN arr_delay END) AS first_arr_delay,
       max(CASE WHEN last_pick = 1 THEN arr_delay END) AS last_arr_delay,
       count(DISTINCT {'dest': dest, 'dep_time': dep_time, 'dep_delay': dep_delay,
                       'arr_time': arr_time, 'arr_delay': arr_delay}) > 1 AS changed
FROM k
GROUP BY flight_date, unique_carrier, flight_num, origin
HAVING count(*) >= 2

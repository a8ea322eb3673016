WITH k AS (
  SELECT *, count(*) OVER (PARTITION BY flight_date, unique_carrier, flight_num, origin) AS key_rows
  FROM ontime_flights
)
SELECT source_file, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE dep_delay_minutes IS NULL) AS BIGINT) AS missing_departure,
  CAST(count(*) FILTER (WHERE arr_delay_minutes IS NULL) AS BIGINT) AS missing_arrival,
  CAST(count(*) FILTER (WHERE day_of_week IS NULL OR flight_date IS NULL
                        OR day_of_week <> isodow(flight_date)) AS BIGINT) AS weekday_mismatch,
  CAST(count(*) FILTER (WHERE (dep_delay IS NOT NULL AND dep_delay_minutes IS NOT NULL
                               AND dep_delay_minutes <> greatest(dep_delay, 0))
                           OR (arr_delay IS NOT NULL AND arr_delay_minutes IS NOT NULL
                               AND arr_delay_minutes <> greatest(arr_delay, 0))) AS BIGINT) AS bad_clamp,
  CAST(count(*) FILTER (WHERE (dep_time IS NOT NULL AND NOT (dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60))
                           OR (arr_time IS NOT NULL AND NOT (arr_time BETWEEN 0 AND 2400 AND arr_time % 100 < 60)))
       AS BIGINT) AS bad_time,
  CAST(count(*) FILTER (WHERE origin = dest) AS BIGINT) AS self_loops,
  CAST(count(*) FILTER (WHERE key_rows > 1) AS BIGINT) AS repeated_keys
FROM k
GROUP BY source_file

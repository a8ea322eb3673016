WITH numbered AS (
  SELECT *, CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
         CAST(row_number() OVER (PARTITION BY year(flight_date), month(flight_date)
                                 ORDER BY flight_date NULLS FIRST, flight_num NULLS FIRST, origin NULLS FIRST, dest NULLS FIRST, unique_carrier NULLS FIRST, carrier NULLS FIRST, arr_time NULLS FIRST, arr_delay NULLS FIRST, arr_delay_minutes NULLS FIRST, dep_time NULLS FIRST, dep_delay NULLS FIRST, dep_delay_minutes NULLS FIRST, day_of_week NULLS FIRST) AS BIGINT) AS record_no
  FROM ontime_flights
)
SELECT record_no, flight_date, flight_num, nullif(nullif(origin, 'NA'), '') AS origin, nullif(nullif(dest, 'NA'), '') AS dest, nullif(nullif(unique_carrier, 'NA'), '') AS unique_carrier, nullif(nullif(carrier, 'NA'), '') AS carrier, arr_time, arr_delay, arr_delay_minutes, dep_time, dep_delay, dep_delay_minutes, day_of_week
FROM numbered

SELECT record_id, source_file, flight_date, flight_num, origin, dest, unique_carrier, carrier,
       crs_dep_time, dep_time, dep_delay, dep_delay_minutes, arr_time, arr_delay,
       arr_delay_minutes, cancelled, diverted, day_of_week,
       loaded_at AT TIME ZONE 'UTC' AS loaded_at
FROM ontime_flights
WHERE year(flight_date) IN (2008)

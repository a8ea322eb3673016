WITH numbered AS (
  SELECT *, CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
         CAST(row_number() OVER (PARTITION BY year(flight_date), month(flight_date)
                                 ORDER BY flight_date NULLS FIRST, flight_num NULLS FIRST, origin NULLS FIRST, dest NULLS FIRST, unique_carrier NULLS FIRST, carrier NULLS FIRST, arr_time NULLS FIRST, arr_delay NULLS FIRST, arr_delay_minutes NULLS FIRST, dep_time NULLS FIRST, dep_delay NULLS FIRST, dep_delay_minutes NULLS FIRST, day_of_week NULLS FIRST) AS BIGINT) AS record_no
  FROM ontime_flights
)
SELECT year, month, record_no,
       concat_ws(',', CAST(record_no AS VARCHAR),
                 coalesce(strftime(flight_date, '%Y-%m-%d'), 'NA'),
                 coalesce(CAST(flight_num AS VARCHAR), 'NA'),
                 coalesce(origin, 'NA'),
                 coalesce(dest, 'NA'),
                 coalesce(unique_carrier, 'NA'),
                 coalesce(carrier, 'NA'),
                 coalesce(CAST(arr_time AS VARCHAR), 'NA'),
                 coalesce(CAST(arr_delay AS VARCHAR), 'NA'),
                 coalesce(CAST(arr_delay_minutes AS VARCHAR), 'NA'),
                 coalesce(CAST(dep_time AS VARCHAR), 'NA'),
                 coalesce(CAST(dep_delay AS VARCHAR), 'NA'),
                 coalesce(CAST(dep_delay_minutes AS VARCHAR), 'NA'),
                 coalesce(CAST(day_of_week AS VARCHAR), 'NA')) AS line
FROM numbered

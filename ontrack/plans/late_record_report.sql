SELECT source_file, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE epoch(loaded_at) >=
            epoch(CAST(date_trunc('month', flight_date) + INTERVAL 1 MONTH AS DATE)) + 60 * 86400)
            AS BIGINT) AS late_rows,
       CAST(max(CAST(floor(epoch(loaded_at) / 86400) AS BIGINT)
                - CAST(epoch(flight_date) / 86400 AS BIGINT)) AS INTEGER) AS max_lag_days,
       min(loaded_at) AT TIME ZONE 'UTC' AS first_loaded_at,
       max(loaded_at) AT TIME ZONE 'UTC' AS last_loaded_at
FROM ontime_flights
GROUP BY source_file

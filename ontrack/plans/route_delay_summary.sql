SELECT origin, dest, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE cancelled) AS BIGINT) AS cancelled,
       avg(dep_delay_minutes) AS dep_delay_avg, avg(arr_delay_minutes) AS arr_delay_avg
FROM ontime_flights WHERE origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest

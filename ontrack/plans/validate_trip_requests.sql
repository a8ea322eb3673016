WITH reqs AS (
  SELECT request_id,
         nullif(upper(trim(x)), '') AS x, nullif(upper(trim(y)), '') AS y,
         nullif(upper(trim(z)), '') AS z,
         CASE WHEN regexp_matches(travel_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN CAST(try_strptime(travel_date, '%m/%d/%Y') AS DATE) END AS travel_date
  FROM trip_requests
), codes AS (
  SELECT origin AS code FROM ontime_flights WHERE origin IS NOT NULL
  UNION SELECT dest FROM ontime_flights WHERE dest IS NOT NULL
)
SELECT request_id, x, y, z, travel_date,
  CASE WHEN x IS NULL OR y IS NULL OR z IS NULL THEN 'missing_airport'
       WHEN travel_date IS NULL THEN 'bad_date'
       WHEN x NOT IN (SELECT code FROM codes) OR y NOT IN (SELECT code FROM codes)
            OR z NOT IN (SELECT code FROM codes) THEN 'unknown_airport'
       WHEN EXISTS (SELECT 1 FROM reqs r2 WHERE r2.request_id < r.request_id
                    AND r2.x IS NOT DISTINCT FROM r.x AND r2.y IS NOT DISTINCT FROM r.y
                    AND r2.z IS NOT DISTINCT FROM r.z
                    AND r2.travel_date IS NOT DISTINCT FROM r.travel_date) THEN 'duplicate'
       ELSE 'ok' END AS status
FROM reqs r

WITH movements AS (
  SELECT unique_carrier, origin AS airport FROM ontime_flights
  WHERE origin IS NOT NULL AND unique_carrier IS NOT NULL
  UNION ALL
  SELECT unique_carrier, dest AS airport FROM ontime_flights
  WHERE dest IS NOT NULL AND unique_carrier IS NOT NULL
), traffic AS (
  SELECT unique_carrier, airport, count(*) AS flights FROM movements GROUP BY unique_carrier, airport
), ranked AS (
  SELECT unique_carrier,
         CAST(row_number() OVER (PARTITION BY unique_carrier ORDER BY flights DESC, airport DESC) AS INTEGER) AS rank,
         airport, CAST(flights AS BIGINT) AS flights
  FROM traffic
)
SELECT * FROM ranked WHERE rank <= 10

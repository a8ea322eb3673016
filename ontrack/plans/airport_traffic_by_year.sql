WITH movements AS (
  SELECT year(flight_date) AS year, origin AS airport FROM ontime_flights WHERE origin IS NOT NULL
  UNION ALL
  SELECT year(flight_date) AS year, dest AS airport FROM ontime_flights WHERE dest IS NOT NULL
), traffic AS (
  SELECT year, airport, count(*) AS flights FROM movements WHERE year IS NOT NULL
  GROUP BY year, airport
)
SELECT CAST(year AS INTEGER) AS year, airport, CAST(flights AS BIGINT) AS flights,
       CAST(row_number() OVER (PARTITION BY year ORDER BY flights DESC, airport DESC) AS INTEGER) AS rank
FROM traffic

WITH movements AS (
  SELECT origin AS airport FROM ontime_flights WHERE origin IS NOT NULL
  UNION ALL
  SELECT dest AS airport FROM ontime_flights WHERE dest IS NOT NULL
), traffic AS (
  SELECT airport, count(*) AS flights FROM movements GROUP BY airport
), top AS (
  SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport DESC) AS INTEGER) AS rank,
         airport, CAST(flights AS BIGINT) AS flights
  FROM traffic ORDER BY flights DESC, airport DESC LIMIT 10
), current AS (
  SELECT code, description FROM (
    SELECT code, description, row_number() OVER (
      PARTITION BY code ORDER BY valid_from DESC, airport_id DESC) AS pick
    FROM airports WHERE valid_to IS NULL) WHERE pick = 1
)
SELECT t.rank, t.airport, t.flights, c.description
FROM top t LEFT JOIN current c ON c.code = t.airport

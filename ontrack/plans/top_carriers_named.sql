WITH means AS (
  SELECT unique_carrier, avg(arr_delay_minutes) AS arrival_delay_avg
  FROM ontime_flights WHERE unique_carrier IS NOT NULL
  GROUP BY unique_carrier HAVING count(arr_delay_minutes) > 0
), top AS (
  SELECT CAST(row_number() OVER (ORDER BY arrival_delay_avg, unique_carrier) AS INTEGER) AS rank,
         unique_carrier, arrival_delay_avg
  FROM means ORDER BY arrival_delay_avg, unique_carrier LIMIT 10
), current AS (
  SELECT code, description FROM (
    SELECT code, description, row_number() OVER (
      PARTITION BY code ORDER BY valid_from DESC, carrier_id DESC) AS pick
    FROM carriers WHERE valid_to IS NULL) WHERE pick = 1
)
SELECT t.rank, t.unique_carrier, t.arrival_delay_avg, c.description
FROM top t LEFT JOIN current c ON c.code = t.unique_carrier

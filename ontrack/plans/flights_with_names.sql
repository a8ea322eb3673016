WITH a AS (
  SELECT code, description, valid_from, valid_to, airport_id AS id FROM airports
), c AS (
  SELECT code, description, valid_from, valid_to, carrier_id AS id FROM carriers
), o AS (
  SELECT f.record_id, a.description,
         row_number() OVER (PARTITION BY f.record_id ORDER BY a.valid_from DESC, a.id DESC) AS pick
  FROM ontime_flights f JOIN a ON a.code = f.origin AND a.valid_from <= f.flight_date
   AND (a.valid_to IS NULL OR f.flight_date < a.valid_to)
), d AS (
  SELECT f.record_id, a.description,
         row_number() OVER (PARTITION BY f.record_id ORDER BY a.valid_from DESC, a.id DESC) AS pick
  FROM ontime_flights f JOIN a ON a.code = f.dest AND a.valid_from <= f.flight_date
   AND (a.valid_to IS NULL OR f.flight_date < a.valid_to)
), n AS (
  SELECT f.record_id, c.description,
         row_number() OVER (PARTITION BY f.record_id ORDER BY c.valid_from DESC, c.id DESC) AS pick
  FROM ontime_flights f JOIN c ON c.code = f.unique_carrier AND c.valid_from <= f.flight_date
   AND (c.valid_to IS NULL OR f.flight_date < c.valid_to)
)
SELECT f.record_id, f.flight_date, f.origin, o.description AS origin_description,
       f.dest, d.description AS dest_description, f.unique_carrier, n.description AS carrier_name
FROM ontime_flights f
LEFT JOIN o ON o.record_id = f.record_id AND o.pick = 1
LEFT JOIN d ON d.record_id = f.record_id AND d.pick = 1
LEFT JOIN n ON n.record_id = f.record_id AND n.pick = 1

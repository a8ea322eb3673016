WITH flown AS (
  SELECT 'airport' AS kind, code, count(*) AS flown FROM (
    SELECT origin AS code FROM ontime_flights WHERE origin IS NOT NULL
    UNION ALL SELECT dest FROM ontime_flights WHERE dest IS NOT NULL) GROUP BY code
  UNION ALL
  SELECT 'carrier', unique_carrier, count(*) FROM ontime_flights
  WHERE unique_carrier IS NOT NULL GROUP BY unique_carrier
), d AS (
  SELECT 'airport' AS kind, airport_id AS id, code, description, valid_from, valid_to FROM airports
  UNION ALL
  SELECT 'carrier', carrier_id, code, description, valid_from, valid_to FROM carriers
), stats AS (
  SELECT kind, code, count(*) AS description_rows,
         count(*) FILTER (WHERE valid_to IS NULL) AS current_rows,
         bool_or(regexp_matches(description, '^\s|\s$') OR length(description) > 120) AS untidy
  FROM d GROUP BY kind, code
), ov AS (
  SELECT DISTINCT a.kind, a.code FROM d a JOIN d b
    ON a.kind = b.kind AND a.code = b.code AND a.id <> b.id
   AND a.valid_from < coalesce(b.valid_to, DATE '9999-12-31')
   AND b.valid_from < coalesce(a.valid_to, DATE '9999-12-31')
   AND a.valid_from < coalesce(a.valid_to, DATE '9999-12-31')
   AND b.valid_from < coalesce(b.valid_to, DATE '9999-12-31')
), keys AS (
  SELECT kind, code FROM flown UNION SELECT kind, code FROM stats
)
SELECT k.kind, k.code, CAST(coalesce(f.flown, 0) AS BIGINT) AS flown,
       CAST(coalesce(s.description_rows, 0) AS BIGINT) AS description_rows,
       CAST(coalesce(s.current_rows, 0) AS BIGINT) AS current_rows,
       (ov.code IS NOT NULL) AS overlaps, coalesce(s.untidy, false) AS untidy
FROM keys k
LEFT JOIN flown f ON f.kind = k.kind AND f.code = k.code
LEFT JOIN stats s ON s.kind = k.kind AND s.code = k.code
LEFT JOIN ov ON ov.kind = k.kind AND ov.code = k.code

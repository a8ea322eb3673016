WITH movements AS (
  SELECT origin AS airport FROM ontime_flights WHERE origin IS NOT NULL
  UNION ALL
  SELECT dest AS airport FROM ontime_flights WHERE dest IS NOT NULL
), traffic AS (
  SELECT airport, count(*) AS flights FROM movements GROUP BY airport
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport DESC) AS INTEGER) AS rank,
         airport, CAST(flights AS BIGINT) AS flights
  FROM traffic
), top AS (SELECT * FROM ranked WHERE rank <= 100),
shifts AS (
  SELECT CAST(range AS INTEGER) AS shift FROM range(0, 201)
), per_shift AS (
  SELECT s.shift, count(*) AS points,
         regr_slope(ln(p.flights), ln(p.rank + s.shift)) AS slope,
         regr_intercept(ln(p.flights), ln(p.rank + s.shift)) AS intercept,
         regr_r2(ln(p.flights), ln(p.rank + s.shift)) AS r2
  FROM top p CROSS JOIN shifts s
  GROUP BY s.shift
), scored AS (
  SELECT *, row_number() OVER (ORDER BY r2 DESC NULLS LAST, shift) AS pick,
         max(CASE WHEN shift = 0 THEN slope END) OVER () AS zipf_slope,
         max(CASE WHEN shift = 0 THEN r2 END) OVER () AS zipf_r2_raw
  FROM per_shift
), best AS (
  SELECT CAST(points AS INTEGER) AS points,
         CASE WHEN points >= 3 THEN shift END AS shift,
         CASE WHEN points >= 3 THEN -slope END AS exponent,
         CASE WHEN points >= 3 THEN exp(intercept) END AS coefficient,
         CASE WHEN points >= 3 THEN r2 END AS r2,
         CASE WHEN points >= 3 THEN shift = 200 END AS at_boundary,
         CASE WHEN points >= 3 THEN -zipf_slope END AS zipf_exponent,
         CASE WHEN points >= 3 THEN zipf_r2_raw END AS zipf_r2
  FROM scored WHERE pick = 1
)
SELECT shift, exponent, coefficient, r2, at_boundary, zipf_exponent, zipf_r2 FROM best

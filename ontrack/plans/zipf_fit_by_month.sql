WITH movements AS (
  SELECT year(flight_date) AS year, month(flight_date) AS month, origin AS airport
  FROM ontime_flights WHERE origin IS NOT NULL
  UNION ALL
  SELECT year(flight_date), month(flight_date), dest FROM ontime_flights WHERE dest IS NOT NULL
), traffic AS (
  SELECT year, month, airport, count(*) AS flights FROM movements
  WHERE year IS NOT NULL GROUP BY year, month, airport
), top AS (
  SELECT * FROM (
    SELECT year, month, airport, flights,
           row_number() OVER (PARTITION BY year, month ORDER BY flights DESC, airport DESC) AS rank
    FROM traffic) WHERE rank <= 100
),
shifts AS (
  SELECT CAST(range AS INTEGER) AS shift FROM range(0, 201)
), per_shift AS (
  SELECT year, month, s.shift, count(*) AS points,
         regr_slope(ln(p.flights), ln(p.rank + s.shift)) AS slope,
         regr_intercept(ln(p.flights), ln(p.rank + s.shift)) AS intercept,
         regr_r2(ln(p.flights), ln(p.rank + s.shift)) AS r2
  FROM top p CROSS JOIN shifts s
  GROUP BY year, month, s.shift
), scored AS (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY r2 DESC NULLS LAST, shift) AS pick,
         max(CASE WHEN shift = 0 THEN slope END) OVER (PARTITION BY year, month) AS zipf_slope,
         max(CASE WHEN shift = 0 THEN r2 END) OVER (PARTITION BY year, month) AS zipf_r2_raw
  FROM per_shift
), best AS (
  SELECT year, month, CAST(points AS INTEGER) AS points,
         CASE WHEN points >= 3 THEN shift END AS shift,
         CASE WHEN points >= 3 THEN -slope END AS exponent,
         CASE WHEN points >= 3 THEN exp(intercept) END AS coefficient,
         CASE WHEN points >= 3 THEN r2 END AS r2,
         CASE WHEN points >= 3 THEN shift = 200 END AS at_boundary,
         CASE WHEN points >= 3 THEN -zipf_slope END AS zipf_exponent,
         CASE WHEN points >= 3 THEN zipf_r2_raw END AS zipf_r2
  FROM scored WHERE pick = 1
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, points, shift,
       exponent, coefficient, r2 FROM best

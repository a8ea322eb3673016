WITH labelled AS (
  SELECT CASE day_of_week WHEN 1 THEN 'SUN' WHEN 2 THEN 'MON' WHEN 3 THEN 'TUE' WHEN 4 THEN 'WED'
                          WHEN 5 THEN 'THU' WHEN 6 THEN 'FRI' WHEN 7 THEN 'SAT' ELSE 'INV' END AS weekday,
         arr_delay_minutes
  FROM ontime_flights
), means AS (
  SELECT weekday, avg(arr_delay_minutes) AS arrival_delay_avg FROM labelled
  GROUP BY weekday HAVING count(arr_delay_minutes) > 0
)
SELECT CAST(row_number() OVER (ORDER BY arrival_delay_avg, weekday) AS INTEGER) AS rank,
       weekday, arrival_delay_avg
FROM means ORDER BY arrival_delay_avg, weekday LIMIT 10

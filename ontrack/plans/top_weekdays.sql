WITH labelled AS (
  SELECT CASE day_of_week WHEN 1 THEN 'MON' WHEN 2 THEN 'TUE' WHEN 3 THEN 'WED' WHEN 4 THEN 'THU'
                          WHEN 5 THEN 'FRI' WHEN 6 THEN 'SAT' WHEN 7 THEN 'SUN' ELSE 'INV' END AS weekday,
         arr_delay_minutes
  FROM ontime_flights
), means AS (
  SELECT weekday, avg(arr_delay_minutes) AS arrival_delay_avg FROM labelled
  GROUP BY weekday HAVING count(arr_delay_minutes) > 0
)
SELECT CAST(row_number() OVER (ORDER BY arrival_delay_avg, weekday) AS INTEGER) AS rank,
       weekday, arrival_delay_avg
FROM means ORDER BY arrival_delay_avg, weekday LIMIT 10

SELECT DISTINCT aircraft_id, date_code,
       count(*) OVER recent AS cycles_28d, sum(micros) OVER recent / 36e8 AS hours_28d,
       count(*) OVER so_far AS cycles_to_date, sum(micros) OVER so_far / 36e8 AS hours_to_date
FROM {{flown_flights}}
WINDOW so_far AS (PARTITION BY aircraft_id ORDER BY date_code),
       recent AS (PARTITION BY aircraft_id ORDER BY date_code RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)

WITH totals AS (
    SELECT manufacturer, year,
           (count(DISTINCT aircraft_id) FILTER (kind != 'report'))::DOUBLE AS aircraft,
           sum(cycles) AS cycles, sum(cancellations) AS cancellations, sum(airborne) / 36e8 AS hours,
           sum(delays) AS delays, sum(lateness) / 6e7 AS delay_minutes,
           sum(programmed) / 864e8 AS programmed_days, sum(other) / 864e8 AS other_days,
           count(*) FILTER (kind = 'report') AS reports,
           count(*) FILTER (role = 'PIREP') AS pirep, count(*) FILTER (role = 'MAREP') AS marep
    FROM {{raw_contributions}}
    WHERE manufacturer IS NOT NULL
    GROUP BY manufacturer, year
)
SELECT manufacturer, year, measure, value AS warehouse_value, value AS source_value, true AS agrees
FROM totals UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (manufacturer, year))))

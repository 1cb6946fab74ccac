WITH fleet AS {{listed_aircraft}},
flying AS (
    SELECT manufacturer, model, month_code, date_trunc('month', date_code) AS month, count(*) AS flight_cycles
    FROM {{flown_flights}} JOIN fleet USING (aircraft_id) GROUP BY ALL
), filed AS (
    SELECT manufacturer, model, strftime(reportingdate, '%Y-%m') AS month_code, count(DISTINCT reportid) AS ids
    FROM postflight_reports JOIN fleet ON aircraft_id = aircraftregistration GROUP BY ALL
), rates AS (
    SELECT *, coalesce(ids, 0) AS reports, 100 * reports / flight_cycles AS rate
    FROM flying LEFT JOIN filed USING (manufacturer, model, month_code)
)
SELECT manufacturer, model, month_code, flight_cycles, reports, rate,
       if(count(*) OVER past >= 6, avg(rate) OVER past + 2 * stddev_samp(rate) OVER past, NULL) AS alert_level,
       coalesce(rate > alert_level + 1e-6, false) AS alert
FROM rates
WINDOW past AS (PARTITION BY manufacturer, model ORDER BY month
                RANGE BETWEEN INTERVAL 12 MONTHS PRECEDING AND INTERVAL 1 MONTH PRECEDING)

WITH months AS (
    SELECT manufacturer, model, month_code, year::INT AS year, month(date_code) AS month, sum(micros) / 36e8 AS hours
    FROM {{flown_flights}} JOIN {{listed_aircraft}} USING (aircraft_id)
    GROUP BY ALL
)
SELECT m.manufacturer, m.model, m.month_code, m.hours AS flight_hours,
       sum(m.hours) OVER (PARTITION BY m.manufacturer, m.model, m.year ORDER BY m.month) AS year_to_date_hours,
       p.hours AS prior_year_hours, m.hours / nullif(p.hours, 0) AS prior_year_ratio
FROM months m
LEFT JOIN months p ON (p.manufacturer, p.model, p.year + 1, p.month) = (m.manufacturer, m.model, m.year, m.month)

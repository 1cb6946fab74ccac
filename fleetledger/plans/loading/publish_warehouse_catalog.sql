WITH monthly AS {{load_fact_flight_monthly}},
days AS (
    SELECT aircraft_id, count(*) AS flown_days, min(date_code) AS first_day, max(date_code) AS last_day
    FROM {{load_fact_flight_daily}}
    WHERE flight_cycles > 0
    GROUP BY ALL
),
months AS (
    SELECT aircraft_id, sum(flight_hours) AS hours, sum(flight_cycles) AS cycles, sum(adoss + adosu) AS days_out
    FROM monthly
    GROUP BY ALL
),
reports AS (
    SELECT aircraft_id, sum(logbook_entries) AS entries, count(DISTINCT reporteur_id) AS people,
           sum(logbook_entries) FILTER (coalesce(flight_cycles, 0) = 0) AS idle
    FROM {{load_fact_logbook}} LEFT JOIN monthly USING (aircraft_id, month_code)
    GROUP BY ALL
)
SELECT aircraft_id, manufacturer, model, coalesce(flown_days, 0) AS flown_days, first_day, last_day,
       coalesce(hours, 0)::DECIMAL(18, 2) AS flight_hours, coalesce(cycles, 0)::BIGINT AS flight_cycles,
       coalesce(days_out, 0)::DECIMAL(18, 2) AS ados, coalesce(entries, 0)::BIGINT AS logbook_entries,
       coalesce(people, 0) AS reporters, coalesce(idle, 0)::BIGINT AS idle_entries
FROM {{listed_aircraft}}
LEFT JOIN days USING (aircraft_id) LEFT JOIN months USING (aircraft_id) LEFT JOIN reports USING (aircraft_id)

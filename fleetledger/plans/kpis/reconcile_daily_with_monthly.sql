SELECT m.aircraft_id, m.month_code, count(*) AS active_days,
       sum(d.flight_hours)::DECIMAL(18, 2) AS daily_hours, min(m.flight_hours)::DECIMAL(18, 2) AS monthly_hours,
       (daily_hours - monthly_hours)::DECIMAL(18, 2) AS drift,
       sum(d.flight_cycles)::BIGINT AS daily_cycles, min(m.flight_cycles)::BIGINT AS monthly_cycles
FROM {{load_fact_flight_daily}} d
JOIN {{load_fact_flight_monthly}} m ON m.aircraft_id = d.aircraft_id AND m.month_code = strftime(d.date_code, '%Y-%m')
GROUP BY m.aircraft_id, m.month_code

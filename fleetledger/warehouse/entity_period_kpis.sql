WITH totals AS (
    SELECT entity_level, manufacturer, entity, period,
           if(period = min(month_code), day(last_day((min(month_code) || '-01')::DATE)), 365) AS period_days,
           count(DISTINCT aircraft_id) AS aircraft,
           sum(flight_hours) AS hours, sum(flight_hours * 3600000000) AS airborne, sum(flight_cycles) AS cycles,
           sum(adoss * 86400000000) AS programmed, sum(adosu * 86400000000) AS other,
           sum(delays) AS delays, sum(cancellations) AS cancellations, sum(total_delay_minutes) * 60000000 AS lateness
    FROM (SELECT *, unnest([month_code, left(month_code, 4)]) AS period FROM {{load_fact_flight_monthly}})
    JOIN {{aircraft_entities}} USING (aircraft_id)
    GROUP BY entity_level, manufacturer, entity, period
)
SELECT * FROM {{utilization_kpis}}

SELECT entity_level, manufacturer, entity, period, aircraft, hours::DECIMAL(18, 2) AS flight_hours,
       cycles::BIGINT AS flight_cycles, COLUMNS(['fh', 'takeoff'])::DECIMAL(10, 2)
FROM {{entity_period_kpis}}

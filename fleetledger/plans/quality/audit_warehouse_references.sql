WITH clean AS {{clean_flights}},
candidates(table_name, aircraft_id, month_code, detail) AS (
    SELECT 'fact_flight_daily', aircraft_id, month_code, day(date_code) FROM clean
    UNION SELECT 'fact_flight_monthly', aircraft_id, month_code, 0 FROM clean
    UNION SELECT 'fact_flight_monthly', aircraft_id, month_code, 0 FROM {{measured_slots}} WHERE aircraft_id IS NOT NULL
    UNION SELECT 'fact_logbook', aircraft_id, month_code, reporteur_id FROM {{kept_reports}}
)
SELECT table_name, 'aircraft_id' AS column_name, aircraft_id AS missing_value, count(*) AS orphan_rows
FROM candidates WHERE aircraft_id NOT IN (SELECT aircraft_reg_code FROM aircraft_lookup) GROUP BY ALL
UNION ALL
SELECT table_name, 'month_code', month_code, count(*)
FROM candidates WHERE month_code NOT IN (SELECT month_code FROM clean) GROUP BY ALL

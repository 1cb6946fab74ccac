SELECT aircraft_manufacturer AS manufacturer, aircraft_reg_code AS aircraft_id, aircraft_model AS model,
       count(*) OVER maker AS aircraft, count(DISTINCT aircraft_model) OVER maker AS models
FROM aircraft_lookup
WINDOW maker AS (PARTITION BY aircraft_manufacturer)

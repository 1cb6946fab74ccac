SELECT aircraft_reg_code AS aircraft_id, aircraft_model AS model, aircraft_manufacturer AS manufacturer
FROM aircraft_lookup

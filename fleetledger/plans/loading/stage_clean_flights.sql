SELECT legid, aircraft_id, date_code, month_code, micros / 36e8 AS flight_hours, (NOT cancelled)::INT AS is_takeoff,
       delayed::INT AS is_delayed, if(delayed, late, 0) / 6e7 AS delay_minutes
FROM {{clean_flights}}

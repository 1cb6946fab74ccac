SELECT legid, aircraft_id, count(*) AS conflicting_slots, count(*) FILTER (NOT planned) AS unprogrammed_slots
FROM {{repaired_flights}} JOIN {{measured_slots}} USING (aircraft_id)
WHERE slot_start < slot_end AND slot_start < arrival AND slot_end > departure
GROUP BY ALL

SELECT reportid, aircraftregistration, reporteurid
FROM postflight_reports
WHERE NOT EXISTS (FROM aircraft_lookup WHERE aircraft_reg_code = aircraftregistration)

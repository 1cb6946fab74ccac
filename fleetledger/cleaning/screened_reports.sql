SELECT *,
       aircraftregistration AS aircraft_id,
       reporteurid AS reporteur_id,
       strftime(reportingdate, '%Y-%m') AS month_code,
       CASE WHEN NOT EXISTS (FROM aircraft_lookup WHERE aircraft_reg_code = aircraftregistration)
                THEN 'unknown_aircraft'
            WHEN reportingdate IS NULL THEN 'no_date'
            WHEN first_day IS NULL OR reportingdate NOT BETWEEN first_day AND last_day THEN 'outside_flights'
            WHEN reporteurid IS NULL OR reporteurclass IS NULL THEN 'no_reporter'
            ELSE 'kept' END AS outcome
FROM postflight_reports, (SELECT min(date_code) AS first_day, max(date_code) AS last_day FROM {{clean_flights}})

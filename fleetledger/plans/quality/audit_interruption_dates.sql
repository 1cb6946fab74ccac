SELECT maintenanceid, flightid, departure,
       CASE WHEN regexp_matches(flightid, '^[0-9]{8}-') AND left(flightid, 4) != '0000'
            THEN try_strptime(left(flightid, 8), '%Y%m%d')::DATE END AS flight_day,
       CASE WHEN flight_day IS NULL THEN 'unreadable_flightid'
            WHEN departure IS NULL THEN 'no_departure'
            WHEN departure != flight_day THEN 'date_differs' END AS problem
FROM operation_interruptions
WHERE problem IS NOT NULL

WITH per_flight AS (SELECT flightid, count(*) AS legs, count(delaycode) AS coded FROM flights GROUP BY ALL)
SELECT maintenanceid, i.flightid, delaycode, coalesce(legs, 0) AS flight_rows,
       CASE WHEN legs IS NULL THEN 'flight_missing' WHEN coded = 0 THEN 'flight_not_delayed'
            ELSE 'code_differs' END AS problem
FROM operation_interruptions i LEFT JOIN per_flight USING (flightid)
WHERE NOT EXISTS (FROM flights f WHERE f.flightid = i.flightid AND f.delaycode = i.delaycode)

SELECT workorderid, aircraftregistration AS aircraft_id, melcategory, reportingdate,
       reportingdate + allowed AS deadline, executiondate
FROM work_orders
JOIN (VALUES ('A', 3), ('B', 10), ('C', 30), ('D', 120)) categories(melcategory, allowed) USING (melcategory)
WHERE kind = 'TechnicalLogBook' AND aircraftregistration IS NOT NULL AND reportingdate IS NOT NULL

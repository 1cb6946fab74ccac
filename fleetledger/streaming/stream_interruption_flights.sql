SELECT DISTINCT maintenanceid, legid, aircraft_id, cancelled, late / 6e7 AS late_minutes
FROM operation_interruptions i JOIN {{repaired_flights}} f USING (flightid)
WHERE f.recordedat BETWEEN i.recordedat - INTERVAL 168 HOURS AND i.recordedat + INTERVAL 168 HOURS

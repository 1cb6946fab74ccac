WITH defects AS (
    SELECT *, DATE '2024-12-31' AS today, reportingdate + allowed AS deadline,
           coalesce(executiondate <= today, false) AS done
    FROM (SELECT DISTINCT * FROM work_orders)
    JOIN (VALUES ('A', 3), ('B', 10), ('C', 30), ('D', 120)) categories(melcategory, allowed) USING (melcategory)
    WHERE kind = 'TechnicalLogBook' AND aircraftregistration IS NOT NULL AND reportingdate <= today
)
SELECT aircraftregistration AS aircraft_id, melcategory,
       count(*) FILTER (done AND executiondate <= deadline) AS on_time,
       count(*) FILTER (done AND executiondate > deadline) AS done_late,
       count(*) FILTER (NOT done AND deadline < today) AS open_overdue,
       count(*) FILTER (NOT done AND deadline >= today) AS open_in_time,
       greatest(max(if(done, executiondate, today) - deadline), 0)::INT AS max_days_over
FROM defects
GROUP BY 1, 2

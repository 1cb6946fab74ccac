WITH defects AS {{defect_deadlines}}
SELECT workorderid, aircraft_id, melcategory, reportingdate, deadline, min(executiondate) AS cleared_on
FROM defects
WHERE deadline < (SELECT max(greatest(reportingdate, executiondate)) FROM defects)
GROUP BY workorderid, aircraft_id, melcategory, reportingdate, deadline
HAVING cleared_on IS NULL OR cleared_on > deadline

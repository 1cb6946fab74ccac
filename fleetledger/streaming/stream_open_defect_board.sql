WITH defects AS {{defect_deadlines}},
unrepaired AS (
    SELECT aircraft_id, deadline, (SELECT max(greatest(reportingdate, executiondate)) FROM defects) AS as_of
    FROM defects
    GROUP BY workorderid, aircraft_id, melcategory, reportingdate, deadline
    HAVING count(executiondate) = 0
)
SELECT aircraft_id, as_of, count(*) AS open_defects, count(*) FILTER (deadline < as_of) AS overdue,
       count(*) FILTER (deadline - as_of BETWEEN 0 AND 3) AS due_soon, min(deadline) AS first_deadline,
       CASE WHEN overdue > 0 THEN 'overdue' WHEN due_soon > 0 THEN 'due_soon' ELSE 'in_time' END AS status
FROM unrepaired
GROUP BY aircraft_id, as_of

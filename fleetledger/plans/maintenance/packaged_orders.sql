WITH headings AS (
    SELECT workpackageid, executiondate AS package_date, executionplace AS package_place
    FROM work_packages
    QUALIFY row_number() OVER (PARTITION BY workpackageid
                               ORDER BY executiondate NULLS LAST, executionplace NULLS LAST) = 1
)
SELECT workpackageid, package_date, package_place,
       (count(*) OVER (PARTITION BY workpackageid) + 19) // 20 AS package_documents,
       workorderid, aircraftregistration, kind, subsystem, melcategory, reportingdate, executiondate, followsorderid
FROM work_orders FULL JOIN headings USING (workpackageid)

WITH packages AS (
    SELECT * FROM work_packages
    WHERE executiondate IS NOT NULL AND executionplace IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workpackageid ORDER BY executiondate, executionplace) = 1
), counted AS (
    SELECT workpackageid, executionplace, strftime(p.executiondate, '%Y-%m') AS month_code,
           count(DISTINCT workorderid) AS ordered,
           count(DISTINCT workorderid) FILTER (o.executiondate IS NOT NULL) AS done
    FROM packages p LEFT JOIN work_orders o USING (workpackageid)
    GROUP BY ALL
)
SELECT executionplace, month_code, count(*) AS packages, count(*) FILTER (ordered = 0) AS empty_packages,
       count(*) FILTER (ordered > 0 AND done = ordered) AS finished_packages,
       sum(ordered)::BIGINT AS order_count, sum(ordered - done)::BIGINT AS open_orders
FROM counted
GROUP BY ALL

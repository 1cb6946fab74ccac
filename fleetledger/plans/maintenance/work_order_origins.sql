WITH RECURSIVE parents AS (
    SELECT o.workorderid, min(p.workorderid) AS parent
    FROM work_orders o LEFT JOIN (SELECT DISTINCT workorderid FROM work_orders) p ON p.workorderid = o.followsorderid
    GROUP BY ALL
), descent(workorderid, origin_id, depth) AS (
    SELECT workorderid, workorderid, 0 FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT p.workorderid, origin_id, depth + 1 FROM descent d JOIN parents p ON p.parent = d.workorderid
)
SELECT workorderid, origin_id, depth, origin_id IS NULL AS in_loop FROM parents LEFT JOIN descent USING (workorderid)

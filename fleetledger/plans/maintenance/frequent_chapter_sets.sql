-- Sets grow by one larger chapter at a time, within each basket, for as long as they stay frequent.
WITH RECURSIVE contents AS (
    SELECT DISTINCT workpackageid, left(subsystem, 2) AS chapter
    FROM work_orders
    WHERE workpackageid IS NOT NULL AND regexp_full_match(subsystem, '[0-9]{4}')
), items AS (
    SELECT *, count(*) OVER (PARTITION BY chapter) / n AS part
    FROM contents, (SELECT count(DISTINCT workpackageid) AS n FROM contents)
), grown(workpackageid, members, expected, n) AS (
    SELECT workpackageid, [chapter], part, n FROM items
    UNION ALL
    SELECT workpackageid, members || [chapter], expected * part, items.n
    FROM grown JOIN items USING (workpackageid)
    WHERE chapter > members[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY members, chapter) >= greatest(items.n, 300)
)
SELECT array_to_string(members, ',') AS chapters, len(members)::INT AS set_size, count(*) AS baskets,
       count(*) / min(n) AS support, count(*) / min(n) / min(expected) AS lift
FROM grown
WHERE len(members) > 1
GROUP BY members

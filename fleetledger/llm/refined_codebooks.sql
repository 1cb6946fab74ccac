SELECT part, entry, coalesce(moved, centre) AS centre
FROM $2 LEFT JOIN (
    SELECT part, entry, list(mean ORDER BY place) AS moved
    FROM (
        SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM (SELECT *, unnest(piece) AS x, generate_subscripts(piece, 1) AS place FROM {{nearest_entries | $1 | $2}})
        GROUP BY ALL
    )
    GROUP BY ALL
) USING (part, entry)

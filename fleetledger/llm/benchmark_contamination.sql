WITH texts AS (
    SELECT doc_id, {{alphanumeric_words}} AS words FROM documents
), items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, {{alphanumeric_words}} AS words FROM benchmark
), passages AS (
    SELECT item_id, least(len(words), 10) AS size, array_to_string(words[place:place + 9], ' ') AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS place FROM items WHERE len(words) > 0)
), windows AS (
    SELECT doc_id, place, array_to_string(words[place:place + size - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM texts, (SELECT DISTINCT size FROM passages))
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word FROM windows JOIN passages USING (passage)
), found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)

WITH documents AS {{remark_words}},
terms AS (
    SELECT search_text, unnest(string_split(search_text, ' ')) AS word
    FROM unnest(['hydraulic pump', 'duct sensor drops out', 'on taxi', 'seepage shows', 'value 417']) t(search_text)
),
counted AS (
    SELECT reportid, word, size, count(*) AS repeats, count(*) OVER (PARTITION BY word) AS holders
    FROM (SELECT reportid, len(words) AS size, unnest(words) AS word FROM documents)
    GROUP BY reportid, word, size
),
scored AS (
    SELECT search_text, reportid,
           sum(ln(1 + (total - holders + 0.5) / (holders + 0.5))
               * 2.2 * repeats / (repeats + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
    FROM terms JOIN counted USING (word), (SELECT count(*) AS total, avg(len(words)) AS mean_size FROM documents)
    GROUP BY ALL
)
SELECT search_text, match_mode, reportid,
       (row_number() OVER (result ORDER BY round(score, 6) DESC, reportid))::INT AS place,
       score, count(*) OVER result AS matches
FROM scored JOIN documents USING (reportid), unnest(['any', 'phrase']) t(match_mode)
WHERE match_mode = 'any' OR contains(' ' || array_to_string(words, ' ') || ' ', ' ' || search_text || ' ')
WINDOW result AS (PARTITION BY search_text, match_mode)
QUALIFY place <= 100

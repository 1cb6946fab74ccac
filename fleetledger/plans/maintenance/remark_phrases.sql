WITH pairs AS (
    SELECT first_word, second_word, count(*) AS occurrences, count(DISTINCT reportid) AS reports
    FROM (SELECT reportid, unnest(words) AS first_word, unnest(words[2:]) AS second_word FROM {{remark_words}})
    WHERE second_word IS NOT NULL
    GROUP BY ALL
),
margins AS (
    SELECT *, occurrences::DOUBLE AS k, sum(k) OVER () AS n,
           sum(k) OVER (PARTITION BY first_word) AS a, sum(k) OVER (PARTITION BY second_word) AS b
    FROM pairs
)
SELECT first_word, second_word, occurrences, reports, a * b / n AS expected,
       2 * list_sum([IF(cell[1] > 0, cell[1] * ln(cell[1] * n / cell[2] / cell[3]), 0) FOR cell IN
                     [[k, a, b], [a - k, a, n - b], [b - k, n - a, b], [n - a - b + k, n - a, n - b]]]) AS strength
FROM margins
WHERE reports >= 5 AND k * n > a * b

WITH pieces AS MATERIALIZED (
    SELECT vec_id, label, part, vector[part * len(vector) // 8 + 1 : (part + 1) * len(vector) // 8] AS piece
    FROM {{integer_embeddings | 4096}}, range(8) AS parts (part)
),
seeds AS MATERIALIZED (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, piece AS centre
    FROM pieces
    QUALIFY entry < 16
),
after_1 AS MATERIALIZED {{refined_codebooks | FROM pieces | FROM seeds}},
after_2 AS MATERIALIZED {{refined_codebooks | FROM pieces | FROM after_1}},
after_3 AS MATERIALIZED {{refined_codebooks | FROM pieces | FROM after_2}},
after_4 AS MATERIALIZED {{refined_codebooks | FROM pieces | FROM after_3}},
after_5 AS MATERIALIZED {{refined_codebooks | FROM pieces | FROM after_4}},
after_6 AS MATERIALIZED {{refined_codebooks | FROM pieces | FROM after_5}},
codes AS (
    SELECT vec_id, label, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM {{nearest_entries | FROM pieces | FROM after_6}}
    GROUP BY ALL
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry)) FROM after_6)
           AS codebooks_sha256
FROM codes

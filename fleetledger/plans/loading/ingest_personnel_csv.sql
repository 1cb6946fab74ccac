WITH parsed AS (
    SELECT lineid, delivered,
           CASE WHEN fields IS NULL THEN 'malformed'
                WHEN regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'ok'
                ELSE 'bad_id' END AS status,
           if(status = 'ok', fields[1], NULL)::BIGINT AS reporteur_id,
           if(status = 'ok', nullif(fields[2], ''), NULL) AS airport
    FROM {{split_lines | 'personnel' | 2}}
)
SELECT *, if(status = 'ok', count(*) OVER (PARTITION BY delivered, reporteur_id) > 1, NULL) AS repeated FROM parsed

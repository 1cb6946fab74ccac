SELECT lineid, delivered,
       CASE WHEN fields IS NULL THEN 'malformed'
            WHEN list_contains(fields, '') THEN 'incomplete'
            ELSE 'ok' END AS status,
       if(status = 'ok', fields[1], NULL) AS aircraft_id,
       if(status = 'ok', fields[2], NULL) AS serial_number,
       if(status = 'ok', fields[3], NULL) AS model,
       if(status = 'ok', fields[4], NULL) AS manufacturer
FROM {{split_lines | 'aircraft' | 4}}

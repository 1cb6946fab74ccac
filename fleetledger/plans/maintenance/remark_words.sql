SELECT reportid, list_transform(regexp_extract_all(remarks, '[A-Za-z0-9]+'), lambda word: lower(word)) AS words
FROM postflight_reports
WHERE remarks IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reportid ORDER BY recordedat DESC, remarks) = 1

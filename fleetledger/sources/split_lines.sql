-- The data lines of one kind of file, with their unquoted fields if there are exactly as many as expected.
WITH trimmed AS (
    SELECT *, if(ends_with(linetext, chr(13)), left(linetext, length(linetext) - 1), linetext) || ',' AS body
    FROM lookup_lines
    WHERE filekind = $1 AND lineno > 1
), split AS (
    SELECT *, regexp_extract_all(body, '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw FROM trimmed
)
SELECT lineid, delivered,
       CASE WHEN len(raw) = $2 AND array_to_string(raw, ',') || ',' = body
            THEN [if(starts_with(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f) FOR f IN raw]
            END AS fields
FROM split

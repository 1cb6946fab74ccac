WITH deliveries AS (
    SELECT delivered, row_number() OVER (ORDER BY delivered) AS number
    FROM (SELECT DISTINCT delivered FROM lookup_lines WHERE filekind = 'personnel')
), listings AS (
    SELECT * FROM {{ingest_personnel_csv}} JOIN deliveries USING (delivered)
    WHERE airport IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reporteur_id, delivered ORDER BY lineid DESC) = 1
), postings AS (
    SELECT reporteur_id, airport, min(delivered) AS valid_from, max(number) + 1 AS number
    FROM (SELECT *, number - row_number() OVER (PARTITION BY reporteur_id, airport ORDER BY number) AS run
          FROM listings)
    GROUP BY reporteur_id, airport, run
)
SELECT reporteur_id, valid_from, delivered AS valid_to, airport FROM postings LEFT JOIN deliveries USING (number)

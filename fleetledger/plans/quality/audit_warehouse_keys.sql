WITH kept AS {{kept_reports}}
SELECT 'dim_reporteur' AS table_name, reporteur_id, '' AS aircraft_id, '' AS month_code, count(*) AS candidate_rows
FROM (SELECT DISTINCT reporteur_id, reporteurclass FROM kept)
LEFT JOIN maintenance_personnel ON reporteurid = reporteur_id
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'fact_logbook', reporteur_id, aircraft_id, month_code, count(DISTINCT reporteurclass)
FROM kept
GROUP BY ALL HAVING count(DISTINCT reporteurclass) > 1

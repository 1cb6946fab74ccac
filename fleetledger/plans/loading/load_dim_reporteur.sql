SELECT reporteur_id, reporteurclass AS type,
       coalesce((SELECT min(airport) FROM maintenance_personnel WHERE reporteurid = reporteur_id), '') AS airport_code
FROM (SELECT reporteur_id, reporteurclass, count(*) AS uses FROM {{kept_reports}} GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY reporteur_id ORDER BY uses DESC, reporteurclass) = 1

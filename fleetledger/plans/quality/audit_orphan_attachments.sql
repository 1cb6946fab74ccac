SELECT filename, maintenanceid, if(maintenanceid IS NULL, 'no_reference', 'unknown_event') AS problem,
       count(*) AS row_count
FROM attachments a
WHERE NOT EXISTS (FROM maintenance_events e WHERE e.maintenanceid = a.maintenanceid)
GROUP BY ALL

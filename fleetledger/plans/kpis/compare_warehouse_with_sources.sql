WITH results AS (
    SELECT 'utilization' AS query_name, 'warehouse' AS side, * FROM {{kpi_utilization}}
    UNION ALL BY NAME SELECT 'utilization' AS query_name, 'source' AS side, * FROM {{baseline_utilization}}
    UNION ALL BY NAME SELECT 'reporting' AS query_name, 'warehouse' AS side, * FROM {{kpi_reporting}}
    UNION ALL BY NAME SELECT 'reporting' AS query_name, 'source' AS side, * FROM {{baseline_reporting}}
    UNION ALL BY NAME SELECT 'reporting_per_role' AS query_name, 'warehouse' AS side, * FROM {{kpi_reporting_per_role}}
    UNION ALL BY NAME SELECT 'reporting_per_role' AS query_name, 'source' AS side, *
                      FROM {{baseline_reporting_per_role}}
), cells AS (
    SELECT * FROM results UNPIVOT INCLUDE NULLS (
        value FOR kpi IN (fh, takeoff, adoss, adosu, ados, adis, du, dc, dyr, cnr, tdr, "add", rrh, rrc))
    WHERE (query_name = 'utilization') != (kpi IN ('rrh', 'rrc'))
)
SELECT query_name, coalesce(w.manufacturer, s.manufacturer) AS manufacturer, year,
       coalesce(w.role, s.role) AS role, kpi,
       CASE WHEN s.side IS NULL THEN 'warehouse' WHEN w.side IS NULL THEN 'source' ELSE 'both' END AS found_in,
       w.value::DECIMAL(20, 4) AS warehouse_value, s.value::DECIMAL(20, 4) AS source_value,
       (w.value - s.value)::DECIMAL(20, 4) AS difference
FROM (SELECT *, [manufacturer, role] AS labels FROM cells WHERE side = 'warehouse') w
FULL JOIN (SELECT *, [manufacturer, role] AS labels FROM cells WHERE side = 'source') s
    USING (query_name, year, kpi, labels)

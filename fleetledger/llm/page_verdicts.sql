WITH rules (site, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT page_id, {{ascii_lower | regexp_extract(url, '://([^/?#]*)', 1)}} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule,
       coalesce(arg_max(verdict, length(site || prefix)), 'allow') AS verdict
FROM parts LEFT JOIN rules ON (host = site OR ends_with(host, '.' || site)) AND starts_with(path, prefix)
GROUP BY page_id, host, path

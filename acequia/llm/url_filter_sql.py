"""DuckDB reference SQL for the static rules in ``url_filter``. The verdict is null when no rule matches."""

URL_RULE_MATCH_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), addresses AS (
    SELECT page_id, CASE WHEN contains(url, '://')
        THEN split_part(split_part(substr(url, strpos(url, '://') + 3), '#', 1), '?', 1) ELSE '' END AS address
    FROM pages
), located AS (
    SELECT page_id,
           translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           substr(address, length(host) + 1) AS path
    FROM addresses
)
SELECT page_id, located.host, located.path, rules.host || rules.path AS rule, verdict
FROM located
LEFT JOIN rules ON ends_with('.' || located.host, '.' || rules.host) AND starts_with(located.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

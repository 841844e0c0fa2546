WITH sites(host, path) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1) AS address
    FROM pages
),
ruled AS (
    SELECT *,
           (SELECT arg_max(s.host || s.path, length(s.host || s.path)) FROM sites s
            WHERE ends_with('.' || p.host, '.' || s.host) AND starts_with(p.path, s.path)) AS rule
    FROM parts p
),
patterns(pattern) AS (
    SELECT unnest(['^adult-x^', '^adult^*^videos^', '^porn^', '^xxx^', '^casino^', '^free-bets^', '^online-poker^',
                   '^cheap-pills^', '^viagra^', '^spam-farm^', '^link-farm^', '^ads-track^', '^adserver^',
                   '/ads/*^banner^'])
),
marked AS (
    SELECT *,
           (SELECT arg_max(pattern, (length(pattern), pattern)) FROM patterns
            WHERE rule IS NULL
              AND regexp_matches(address, replace(replace(pattern, '*', '.*'), '^', '(?:[^a-z0-9]|\A|\z)'), 'is')
           ) AS pattern
    FROM ruled
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') OR pattern IS NOT NULL THEN 'block' ELSE 'allow' END AS verdict,
       pattern
FROM marked

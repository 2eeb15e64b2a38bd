"""DuckDB reference implementations of the text queries that can be expressed in SQL."""

URL_VERDICTS_SQL = """
WITH rules (host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
spam AS (
    SELECT DISTINCT host FROM urls
    WHERE list_has_any(string_split_regex(host, '[.-]'), [
        'ads', 'adserver', 'bets', 'betting', 'casino', 'pills', 'poker', 'porn', 'viagra', 'xxx'])
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
       coalesce(verdict, if(spam.host IS NULL, 'allow', 'block')) AS verdict,
       spam.host AS listed_host
FROM urls
LEFT JOIN rules
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
LEFT JOIN spam ON ends_with('.' || urls.host, '.' || spam.host)
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY length(rule) DESC, length(listed_host) DESC) = 1
"""

-- Whether each page capture was on the block list when it was fetched.
WITH names AS (
    SELECT lower(split_part(regexp_replace(name, '/$', ''), '/', 1)) AS host,
           regexp_extract(regexp_replace(name, '/$', ''), '^[^/]*/(.*)$', 1) AS path,
           listed_at, bool_or(action = 'add') AS listed
    FROM url_list_entries WHERE listed_at IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT *, lead(listed_at) OVER (PARTITION BY host, path ORDER BY listed_at) AS until FROM names
), pages AS (
    SELECT DISTINCT ON (capture_id) capture_id, url, fetched_at,
           lower(regexp_extract(url, '^[^:]*://(?:[^/?#]*@)?([^/?#:]*)', 1)) AS host,
           regexp_extract(url, '^[^:]*://[^/?#]*/([^?#]*)', 1) AS path
    FROM page_captures
), found AS (
    SELECT DISTINCT capture_id FROM pages p JOIN changes c
      ON c.listed AND p.fetched_at >= c.listed_at AND (c.until IS NULL OR p.fetched_at < c.until)
     AND ends_with('.' || p.host, '.' || c.host)
     AND (c.path = '' OR starts_with(p.path || '/', c.path || '/'))
    WHERE regexp_matches(p.url, '^https?://', 'i')
)
SELECT capture_id, url, fetched_at,
       CASE WHEN url IS NOT NULL AND fetched_at IS NOT NULL THEN f.capture_id IS NOT NULL END AS blocked
FROM pages LEFT JOIN found f USING (capture_id)

"""DuckDB reference queries defining the expected output of some corpus plans on the same tables."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT row_number() OVER () AS place, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(r.host || r.path) DESC) = 1
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH numbered AS (
    SELECT row_number() OVER () AS place, doc_id, source, text FROM documents
), lines AS (
    SELECT place, source, line, number,
           trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT place, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM numbered)
    )
), boilerplate AS (
    SELECT bare FROM (SELECT DISTINCT bare, source FROM lines WHERE bare <> '')
    GROUP BY bare HAVING count(*) >= 8
), cleaned AS (
    SELECT place,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (b.bare IS NULL), '') AS text,
           count(b.bare) AS removed,
           count(*) FILTER (b.bare IS NULL AND l.bare <> '') AS remaining
    FROM lines l LEFT JOIN boilerplate b ON l.bare = b.bare
    GROUP BY place
)
SELECT doc_id, source, c.text, coalesce(removed, 0)::INT AS removed_lines,
       coalesce(removed > 0 AND remaining = 0, false) AS emptied
FROM numbered LEFT JOIN cleaned c USING (place)
"""

ARCHIVED_PAGES = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::INT + 1]
           FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM hashed
"""

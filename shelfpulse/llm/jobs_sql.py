"""DuckDB reference queries that define the expected output of the corpus jobs."""

DOCUMENT_SHARDS = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents),
placed AS (
    SELECT *, CAST((2 * sum(size) OVER so_far - size) * 24 // (2 * sum(size) OVER ()) AS INTEGER) AS shard
    FROM sized WINDOW so_far AS (ORDER BY doc_id NULLS FIRST ROWS UNBOUNDED PRECEDING))
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id NULLS FIRST) - 1 AS slot FROM placed
"""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
urls AS (
    SELECT row_number() OVER () AS line, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY length(r.host || r.path) DESC) = 1
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = rf"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS i, unnest(words) AS word FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY i <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.size + y.size - common)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other),
components AS (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY ALL)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) JOIN components USING (doc_id)
"""

_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT CAST(item_id AS VARCHAR) AS item, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item, width, array_to_string(words[i:i + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS i FROM items WHERE width > 0)),
docs AS MATERIALIZED (SELECT row_number() OVER () AS line, doc_id, {_WORDS} AS words FROM documents),
words AS (SELECT line, generate_subscripts(words, 1) AS i, unnest(words) AS word FROM docs),
runs AS (
    SELECT line, i, list(word) OVER (PARTITION BY line ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words),
phrases AS (
    SELECT line, i, array_to_string(run[:width], ' ') AS phrase FROM runs, (SELECT DISTINCT width FROM windows)),
hits AS (SELECT line, item, unnest(range(i, i + width)) AS word FROM phrases JOIN windows USING (phrase)),
found AS (
    SELECT line, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY line)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (line)
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)),
texts AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents),
split AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
judged AS (
    SELECT part,
           concat(if(len(words) < 50, 'A', ''),
                  if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text), 'C', ''),
                  if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM split),
walked AS (
    SELECT *, list_min([i FOR i IN range(1, 6) IF contains(failed, filter_order[i])]) AS removed_at
    FROM judged, orders WHERE length(filter_order) = 5),
steps AS (
    SELECT part, filter_order, step::INT AS step, count(*) FILTER (coalesce(removed_at, 6) > step) AS kept,
           count(*) FILTER (removed_at = step) AS removed,
           count(*) FILTER (removed_at < step AND contains(failed, filter_order[step])) AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (removed_at = step AND good) AS good_lost,
           count(*) FILTER (removed_at = step AND toxic) AS toxic_lost
    FROM walked, range(1, 6) AS numbers(step) GROUP BY ALL)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM steps
"""

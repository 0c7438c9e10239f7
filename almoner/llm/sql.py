"""Straightforward DuckDB reference queries for the corpus results that can be expressed in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           coalesce(list_sum(list_transform(q.vector, lambda x, i: x * v.vector[i])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT row_no, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER next_five AS shingle FROM words
    WINDOW next_five AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)),
sizes AS (SELECT row_no, count(*) AS n FROM shingles GROUP BY row_no),
shared AS (
    SELECT x.row_no AS a, y.row_no AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.row_no = a JOIN sizes y ON y.row_no = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reached(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM texts UNION SELECT b, doc_id FROM reached JOIN links ON a = row_no),
components AS (SELECT row_no, min(doc_id) AS component_id FROM reached GROUP BY row_no)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts JOIN components USING (row_no) LEFT JOIN sizes USING (row_no)
"""

QUALITY_VERDICTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
words AS (SELECT row_no, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
phrases AS (
    SELECT row_no, place, string_agg(word, ' ') OVER next_five AS phrase FROM words
    WINDOW next_five AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= n - 4),
recurring AS (SELECT row_no, place FROM phrases QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1),
repeats AS (
    SELECT row_no, count(DISTINCT covered) AS n
    FROM (SELECT row_no, unnest(range(place, place + 5)) AS covered FROM recurring) GROUP BY row_no),
measured AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR n_symbols > 0.25 * n_words OR n_dup_lines > 0.4 * len(lines)
               OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words AS failed
    FROM texts LEFT JOIN repeats USING (row_no)),
hosts AS (
    SELECT source, count(*) AS n, avg(failed::INT) AS rate FROM measured WHERE source IS NOT NULL GROUP BY source),
moments AS (
    SELECT avg(rate) AS mean,
           (var_samp(rate) / nullif(mean * (1 - mean), 0) - avg(1 / n)) / nullif(1 - avg(1 / n), 0) AS correlation,
           CASE WHEN correlation > 0 THEN least(greatest(1 / correlation - 1, 5), 1000) ELSE 1000 END AS strength
    FROM hosts),
verdicts AS (
    SELECT source, (rate * n + mean * strength) / (n + strength) AS shrunk, least(rate, shrunk) > 0.5 AS rejected
    FROM hosts, moments)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND rejected IS NOT TRUE AS kept, failed, shrunk AS host_failure_rate,
       rejected IS TRUE AS host_rejected
FROM measured LEFT JOIN verdicts USING (source)
"""

URL_VERDICTS = r"""
WITH rules(verdict, site, prefix) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
urls AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_replace(string_split(host, '@')[-1], '\.?(:[0-9]*)?$', '') AS bare_host
    FROM pages),
matched AS (
    SELECT page_id, host, path,
           (SELECT arg_max(rules, length(site || prefix)) FROM rules
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS written,
           (SELECT arg_max(rules, length(site || prefix)) FROM rules
            WHERE ends_with('.' || bare_host, '.' || site) AND starts_with(path, prefix)) AS bare
    FROM urls)
SELECT page_id, host, path, written.site || written.prefix AS rule,
       coalesce(written.verdict, bare.verdict, 'allow') AS verdict
FROM matched
"""


def _cluster_assignment_sql(number: int) -> str:
    return f"""
assigned_{number} AS MATERIALIZED (
    SELECT vec_id, vector, cluster, centroid,
           list_sum(list_transform(vector, lambda x, i: (x - centroid[i]) * (x - centroid[i])))::BIGINT AS distance
    FROM vectors, centroids_{number}
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1)"""


def _centroid_update_sql(number: int) -> str:
    return f"""{_cluster_assignment_sql(number)},
sums_{number} AS (
    SELECT cluster, axis, sum(x) AS total, count(*) AS n
    FROM (SELECT cluster, unnest(vector) AS x, generate_subscripts(vector, 1) AS axis FROM assigned_{number})
    GROUP BY ALL),
means_{number} AS (
    SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY axis) AS mean
    FROM sums_{number} GROUP BY cluster),
centroids_{number + 1} AS MATERIALIZED (
    SELECT cluster, coalesce(mean, centroid) AS centroid
    FROM centroids_{number} LEFT JOIN means_{number} USING (cluster))"""


VECTOR_CLUSTERS = f"""
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id,
           list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
centroids_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id), vector) - 1)::INT AS cluster, vector AS centroid
    FROM vectors QUALIFY cluster < 16),
{",".join(map(_centroid_update_sql, range(3)))},{_cluster_assignment_sql(3)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_3
"""

SOURCE_DIVERGENCE = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents),
uses AS MATERIALIZED (
    SELECT row_no, lang, source, unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
vocabulary AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT row_no) >= 3),
counts AS (SELECT lang, source, term, count(*) AS n_uses FROM uses GROUP BY ALL),
shares AS MATERIALIZED (
    SELECT lang, source, term, q, coalesce(n_uses, 0) AS n,
           1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT DISTINCT lang, source FROM texts) LEFT JOIN vocabulary USING (lang)
    LEFT JOIN counts USING (lang, source, term)),
items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source != b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""

FREQUENT_LINES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts)),
frequent AS (SELECT key, true AS dropped FROM lines WHERE key != '' GROUP BY key HAVING count(DISTINCT row_no) >= 10)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN frequent USING (key) GROUP BY row_no, doc_id
"""

"""Brute-force reference implementations of the queries in DuckDB SQL."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT row_number() OVER () AS n, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(r.host || r.path) DESC) = 1
"""

# Requires a preceding links(id, other) CTE that contains each edge in both directions.
_COMPONENTS = """
reach(id, other) AS (
    FROM links UNION SELECT r.id, l.other FROM reach r JOIN links l ON l.id = r.other
), components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
"""

_FINITE_VECTORS = """
finite AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE {_FINITE_VECTORS},
points AS MATERIALIZED (FROM finite WHERE len(list_filter(v, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM points a JOIN points b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.93
), {_COMPONENTS}
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.id = vec_id) AS n_links,
    coalesce(c.component_id, vec_id) AS component_id,
    coalesce(c.component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN components c ON c.id = vec_id
"""

BEST_MATCHES = f"""
WITH {_FINITE_VECTORS},
whole AS MATERIALIZED (SELECT vec_id, [floor(256 * x) FOR x IN v] AS v FROM finite),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

WARC_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
archived AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS hex,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM payloads
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex, i // 4 * 5 + 1, 5))::INT >> (15 - i % 4 * 5)) & 31)
        ] FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
    if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM archived
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), words AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER doc, lead(word, 2) OVER doc,
        lead(word, 3) OVER doc, lead(word, 4) OVER doc) AS shingle
    FROM words WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT id, other FROM common c JOIN sizes a ON a.doc_id = id JOIN sizes b ON b.doc_id = other
    WHERE 100 * c.n >= 75 * (a.n + b.n - c.n)
), {_COMPONENTS}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(component_id, doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON id = doc_id
"""

_LOWER_TEXT = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

BENCHMARK_OVERLAPS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, item_id,
        regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
), runs AS MATERIALIZED (
    SELECT n, item_id, place, least(size, 10) AS width,
        list(word) OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) w
    FROM (
        SELECT n, item_id, len(w) AS size, unnest(w) AS word, generate_subscripts(w, 1) AS place
        FROM texts
    )
), windows AS (FROM runs WHERE item_id IS NOT NULL AND len(w) = width),
starts AS (
    SELECT n, place, w[:widths.width] AS w
    FROM runs, (SELECT DISTINCT width FROM windows) widths
    WHERE item_id IS NULL AND len(w) >= widths.width
), found AS MATERIALIZED (
    SELECT s.n, s.place, width, item_id, t.n AS item, s.place - t.place AS shift,
        s.place - row_number() OVER (PARTITION BY s.n, t.n, s.place - t.place ORDER BY s.place) run
    FROM starts s JOIN windows t USING (w)
), hits AS (
    SELECT n, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT n, item_id, unnest(range(place, place + width)) AS word FROM found) GROUP BY n
), longest AS (
    SELECT n, max(length) AS length
    FROM (SELECT n, count(*) + max(width) - 1 AS length FROM found GROUP BY n, item, shift, run)
    GROUP BY n
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated, coalesce(length, 0) AS longest_match
FROM texts LEFT JOIN hits USING (n) LEFT JOIN longest USING (n) WHERE item_id IS NULL
"""

SOURCE_DIVERGENCES = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), occurrences AS MATERIALIZED (SELECT n, lang, source, unnest(terms) AS term FROM texts),
kept AS (SELECT lang, term FROM occurrences GROUP BY ALL HAVING count(DISTINCT n) >= 3),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, count(n)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT lang, source, term, n,
        1 + 1000000000 * (n + 1) // (sum(n) OVER own + count(*) OVER own) AS p,
        1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 1)
            // (sum(n) OVER (PARTITION BY lang) + count(*) OVER own) AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN sources others(lang, item) USING (lang)
        LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""

# DuckDB has no CRC-32 function, so compute it for ``feature`` bit by bit with zlib's polynomial.
_CRC32 = f"""xor({0xFFFFFFFF}, list_reduce(
    [{0xFFFFFFFF}] || flatten([
        [('0x' || digits)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
        FOR digits IN regexp_extract_all(hex(encode(feature)), '..')
    ]),
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * {0xEDB88320})
))"""

BENCHMARK_LIKE_SAMPLE = rf"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, is_target,
        regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (
        SELECT doc_id, false AS is_target, text FROM documents
        UNION ALL SELECT NULL, true, text FROM benchmark
    )
), features AS MATERIALIZED (
    FROM (
        SELECT doc_id, is_target, unnest([word, word || ' ' || next_word]) AS feature
        FROM (SELECT doc_id, is_target, unnest(w) AS word, unnest(w[2:]) AS next_word FROM texts)
    ) WHERE feature IS NOT NULL
), hashed AS MATERIALIZED (
    FROM features JOIN (
        SELECT feature, {_CRC32} % 10000 AS bucket FROM (SELECT DISTINCT feature FROM features)
    ) USING (feature)
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000)::DOUBLE / ((s + 1) * (sum(t) OVER () + 10000)::DOUBLE)
    )) AS gain
    FROM (
        SELECT bucket, count_if(NOT is_target) AS s, count_if(is_target) AS t
        FROM hashed GROUP BY bucket
    )
), weights AS (
    SELECT doc_id, count(*) AS n, floor(sum(gain) / count(*))::BIGINT AS mean
    FROM hashed JOIN gains USING (bucket) WHERE NOT is_target GROUP BY doc_id
), scored AS (
    SELECT doc_id, coalesce(len(w), 0) >= 20 AS eligible, coalesce(n, 0) AS n_features,
        coalesce(mean, 0) AS weight, ('0x' || sha256('7:' || doc_id)[:8])::BIGINT::DOUBLE AS h,
        weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score
    FROM texts LEFT JOIN weights USING (doc_id) WHERE NOT is_target
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place,
        25 * count(*) OVER (PARTITION BY eligible) // 100 AS n_drawn
    FROM scored
)
SELECT doc_id, n_features, weight, score, if(eligible AND place <= n_drawn, place, NULL) AS rank
FROM placed
"""

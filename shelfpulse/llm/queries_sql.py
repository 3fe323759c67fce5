"""DuckDB reference queries for the jobs in `queries` that can be expressed in plain SQL."""

REPEATED_BYTES_SQL = """
WITH contents AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
windows AS (
    SELECT doc_id, unnest(range(strlen(digits) // 2 - 49)) AS start,
        unnest(list_transform(range(strlen(digits) // 2 - 49),
            lambda i: content[i + 1 : i + 50])) AS bytes
    FROM (SELECT *, unhex(digits) AS content FROM contents)
),
repeats AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY bytes)),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place, true AS gone FROM repeats
),
places AS (
    SELECT *, lag(gone) OVER (PARTITION BY doc_id ORDER BY place) AS previous_gone
    FROM (
        SELECT doc_id, unnest(range(strlen(digits) // 2)) AS place,
            unnest(regexp_extract_all(digits, '..')) AS byte
        FROM contents
    ) LEFT JOIN removed USING (doc_id, place)
)
SELECT doc_id, count(place) AS n_bytes, count(gone) AS n_removed,
    count(gone) FILTER (previous_gone IS NULL) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (gone IS NULL), '')))
        AS kept_sha256
FROM contents LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        CAST(CAST(unhex(sha1(payload)) AS BITSTRING) AS VARCHAR) AS bits,
        nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + CAST('0b' || bits[i : i + 4] AS INTEGER)]
        FOR i IN range(1, 160, 5)
    ], '') AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to,
    CAST(NULL AS VARCHAR) AS error
FROM payloads
"""

_IS_FINITE = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"

_TOP_MATCHES_TEMPLATE = """
WITH vectors AS (SELECT vec_id, {vector} AS v FROM embeddings WHERE {usable}),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.v, c.v) AS {kind}) AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % {every} = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scores QUALIFY rank <= {count}
"""

EMBEDDING_NEIGHBOURS_SQL = _TOP_MATCHES_TEMPLATE.format(
    vector="CAST(embedding AS DOUBLE[])",
    usable=f"{_IS_FINITE} AND len(list_filter(embedding, lambda x: x <> 0)) > 0",
    kind="DOUBLE",
    every=20,
    count=20,
)

FIXED_POINT_TOP_SCORES_SQL = _TOP_MATCHES_TEMPLATE.format(
    vector="[floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding]",
    usable=_IS_FINITE,
    kind="BIGINT",
    every=50,
    count=5,
)

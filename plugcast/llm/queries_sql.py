"""Brute-force DuckDB SQL reference implementations of the corpus queries that use no trained model."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

LINE_FREQUENCY_RULES = f"""
WITH docs AS (
    SELECT doc_id, coalesce(source, '') AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS run
    FROM docs
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id
),
line_words AS (
    SELECT doc_id, host, md5(body) AS content, regexp_extract_all(unnest(lines), {_WORD_PATTERN}) AS words FROM docs
),
plain AS (
    SELECT *, regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS line FROM line_words
),
hosts AS (SELECT host, count(DISTINCT body) AS size FROM docs GROUP BY host),
frequent AS (
    SELECT host, line FROM plain JOIN hosts USING (host) GROUP BY host, line, size
    HAVING count(DISTINCT content) > greatest(5, 0.01 * size)
),
removed AS (
    SELECT doc_id, count(*) AS n_lines, sum(len(words))::BIGINT AS n
    FROM plain JOIN frequent USING (host, line) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(removed.n, 0) <= n_words AS kept,
       coalesce(n_lines, 0) AS n_removed_lines, coalesce(removed.n, 0) AS n_removed_words
FROM docs LEFT JOIN covered USING (doc_id) LEFT JOIN removed USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([x[1] * x[2] FOR x IN list_zip(query.vector, other.vector)]), 0) AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scored QUALIFY rank <= 10
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
),
linked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ')
                   FOR i IN range(1, greatest(len(words) - 3, 2))]) AS run
    FROM docs WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(run) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (run) GROUP BY ALL
),
links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM docs
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

"""DuckDB SQL reference implementations of selected corpus queries, used to compute expected results in tests."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS latest
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < latest THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 1000 AND page_id < latest THEN latest END AS refers_to
FROM payloads
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector) AS product
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY product DESC, vec_id) AS INTEGER) AS rank,
       vec_id, TRY_CAST(product AS BIGINT) AS score
FROM scored
QUALIFY rank <= 5
"""

LINE_QUALITY = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS words FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), normalised AS (
    SELECT doc_id, source, md5(body) AS body,
           regexp_extract_all(regexp_replace(lower(unnest(lines)), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS line
    FROM texts
), frequent AS (
    SELECT doc_id, line, count(DISTINCT body) OVER (PARTITION BY source, line) AS holders,
           count(DISTINCT body) OVER (PARTITION BY source) AS of_host
    FROM normalised
    QUALIFY holders > 20 OR holders >= 4 AND holders > 0.05 * of_host
), lost AS (
    SELECT doc_id, count(*) AS lines, CAST(sum(len(line)) AS BIGINT) AS words FROM frequent GROUP BY doc_id
)
SELECT doc_id, len(texts.words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(texts.lines) - len(list_distinct(texts.lines)) AS n_dup_lines,
       coalesce(covered.words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND NOT coalesce(2 * lost.words > n_words OR n_words - lost.words < 25, false) AS kept,
       coalesce(lost.lines, 0) AS removed_lines, coalesce(lost.words, 0) AS removed_words
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN lost USING (doc_id)
"""

"""Naive DuckDB reference queries for testing the jobs that can be expressed in SQL."""

EXACT_COPY_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_COPY_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id AS a, other.doc_id AS b FROM sized one JOIN sized other USING (shingle)
    GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reached GROUP BY doc_id
"""

CONTAMINATION_REPORT = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS content
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT found.id, CAST(item.id AS varchar) AS item_id, unnest(range(found.start, found.start + found.size)) AS word
    FROM windows found JOIN windows item USING (content) WHERE item.is_item AND NOT found.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id != keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (doc_id = coalesce(keeper, doc_id)), ''))
           AS kept_sha256
FROM keyed LEFT JOIN shared USING (key) GROUP BY doc_id
"""

INFILLING_SAMPLES = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS tokens,
           len(tokens) AS n, [('0x' || sha256('1:' || doc_id)[pos:pos + 7])::BIGINT FOR pos IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(tokens[1:low], ''), '') AS prefix,
           coalesce(array_to_string(tokens[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(tokens[high + 1:], ''), '') AS suffix,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""

HARD_NEGATIVES = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS same,
           list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM vectors anchor JOIN vectors other ON anchor.vec_id % 100 = 0 AND anchor.vec_id != other.vec_id
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE same
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
       (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT same AND 100 * score BETWEEN 80 * positive_score AND 100 * positive_score QUALIFY rank <= 5
"""

"""Reference implementations in DuckDB SQL, used to validate the corpus queries on small tables."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]
    ) AS shingles
    FROM split
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT own.doc_id, other.doc_id AS other_id
    FROM members AS own JOIN members AS other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 75 * (own.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other_id) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Covers the license scan columns that depend only on the four license phrases.
LICENSE_PHRASES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), labelled AS (
    SELECT doc_id, place, CASE
        WHEN string_agg(word, ' ') OVER (onward ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) = 'gnu general public license'
            THEN 'gpl'
        WHEN word = 'apache' AND lead(word) OVER onward = 'license' THEN 'apache'
        WHEN word = 'cc' AND lead(word) OVER onward = 'by' THEN 'cc-by'
        WHEN word = 'mit' AND lead(word) OVER onward = 'license' THEN 'mit'
    END AS label
    FROM places WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM labelled WHERE label IS NOT NULL) USING (doc_id) GROUP BY doc_id
"""

SOURCE_DIVERGENCE_SQL = rf"""
WITH split AS (
    SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), sources AS (
    SELECT DISTINCT lang, source FROM split
), kept AS (
    SELECT lang, term FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM split)
    GROUP BY ALL HAVING count(*) >= 30
), occurring AS (
    SELECT lang, source, term, count(*) AS n FROM (SELECT lang, source, unnest(terms) AS term FROM split) GROUP BY ALL
), counts AS (
    SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n, count(*) OVER (PARTITION BY lang, source) AS v
    FROM sources JOIN kept USING (lang) LEFT JOIN occurring USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, n,
        1 + 1000000000 * (n + 5) // (sum(n) OVER (PARTITION BY lang, source) + 5 * v) AS p,
        1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 5) // (sum(n) OVER (PARTITION BY lang) + 5 * v) AS q
    FROM counts
), items AS (
    SELECT own.lang, own.source, 'pair' AS part, other.source AS item, coalesce(sum(abs(a.p - b.p)), 0) AS value
    FROM sources AS own JOIN sources AS other ON own.lang = other.lang AND own.source != other.source
    LEFT JOIN shares AS a ON a.lang = own.lang AND a.source = own.source
    LEFT JOIN shares AS b ON b.lang = own.lang AND b.source = other.source AND b.term = a.term
    GROUP BY own.lang, own.source, other.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY items.value DESC, item))::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""

FILL_IN_MIDDLE_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
        [('0x' || sha256(concat('1:', doc_id))[8 * k + 1:8 * k + 8])::BIGINT FOR k IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT doc_id, body, n, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, a) AS prefix_chars, if(form = 'plain', NULL, b - a) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN concat('<P>', body[:a], '<S>', body[b + 1:], '<M>', body[a + 1:b])
        WHEN 'spm' THEN concat('<S>', body[b + 1:], '<P>', body[:a], '<M>', body[a + 1:b])
        ELSE body END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM cut
"""

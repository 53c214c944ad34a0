"""Reference DuckDB SQL for the corpus reports. All pairs that share a shingle are compared, so keep inputs small."""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+')"
_LETTER_WORDS = r"regexp_extract_all(lower(coalesce(text, '')), '[\pL\pN\pM]+')"


def _shingles_sql(table: str, id_column: str, words: str) -> str:
    """Build a subquery of ``id``, ``shingle`` and shingle set ``size``. Texts of 1 to 4 words yield one shingle."""
    return f"""(
        SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM (
            SELECT DISTINCT id, unnest(list_transform(
                range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
            FROM (SELECT {id_column} AS id, {words} AS words FROM {table}) WHERE len(words) > 0))"""


EXACT_COPIES = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain FROM documents)
WINDOW equal AS (PARTITION BY plain)
"""

BENCHMARK_CONTAMINATION = f"""
WITH contained AS (
    SELECT d.id AS doc_id, b.id AS item_id, count(*) / b.size AS share
    FROM {_shingles_sql("documents", "doc_id", _LETTER_WORDS)} d
    JOIN {_shingles_sql("benchmark", "item_id", _LETTER_WORDS)} b USING (shingle)
    GROUP BY d.id, b.id, b.size HAVING 5 * count(*) >= 4 * b.size)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       first(item_id ORDER BY share DESC, item_id) AS item_id, coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN contained USING (doc_id) GROUP BY doc_id
"""

NEAR_COPIES = f"""
WITH RECURSIVE shingles AS MATERIALIZED {_shingles_sql("documents", "doc_id", _SPACED_WORDS)},
links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept,
       count(*) OVER (PARTITION BY component_id) AS group_size
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT id AS doc_id, size FROM shingles) USING (doc_id)
"""

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, regexp_split_to_table({_ASCII_LOWER}, '[.,;:!?\x0A-\x0D]') AS piece
          FROM documents)),
counts AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*)::HUGEINT AS f
    FROM (SELECT lang, unnest(list_transform(
              range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
          FROM pieces, range(1, 5) sizes(size))
    GROUP BY lang, phrase HAVING count(*) >= 30),
cuts AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r, 2000000 * c.f // (head.f + tail.f) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1),
inside AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, f FROM counts, range(1, 4) x(i), range(2, 5) y(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase,
       a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n, score::BIGINT AS score
FROM cuts JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE NOT EXISTS (FROM inside WHERE inside.lang = cuts.lang AND inside.phrase = cuts.phrase AND 100 * f >= 80 * cuts.a)
QUALIFY rank <= 2000
"""

"""DuckDB reference queries for the jobs in ``compression``."""

from vecspark.jobs.shared_sql import (
    OTHER_PROBES,
    PASSAGE_PROBES,
    PASSAGES,
    PERSONS,
    UPDATED_OTHER_PERSONS,
    top,
    usable,
)

QUANTIZE_TO_BYTES = f"""
WITH elements AS (SELECT person_id, unnest(v) AS x, generate_subscripts(v, 1) AS place FROM {usable(PERSONS)}),
coded AS (
    SELECT *, min(x) OVER (PARTITION BY place) AS low, max(x) OVER (PARTITION BY place) - low AS span,
           CASE WHEN span = 0 THEN 0 ELSE floor(255 * ((x - low) / span)) END AS code
    FROM elements),
encoded AS (
    SELECT person_id, list(code::INT ORDER BY place) AS codes,
           sqrt(sum(pow(low + (code + 0.5) / 255 * span - x, 2))) AS error
    FROM coded GROUP BY person_id)
SELECT person_id, codes, error FROM persons LEFT JOIN encoded USING (person_id)
"""


def _sign_bits_sql(table: str) -> str:
    return f"(SELECT id, list_transform(v, lambda x: (x > 0)::DOUBLE) AS v FROM {usable(table)})"


SIGN_CODE_SEARCH = f"""
WITH scored AS (
    SELECT probe_id, passage_id, (score * score)::INT AS differing_bits, list_cosine_similarity(q.v, r.v) AS similarity
    FROM {top(_sign_bits_sql(PASSAGE_PROBES), _sign_bits_sql(PASSAGES), 200)}
    JOIN {PASSAGE_PROBES} q ON q.id = query_id JOIN {PASSAGES} r ON r.id = record_id)
SELECT probe_id, (row_number() OVER (PARTITION BY probe_id ORDER BY similarity DESC, passage_id))::INT AS rank,
       * EXCLUDE (probe_id)
FROM scored QUALIFY rank <= 10
"""

SIGN_CODE_NEIGHBOURS = f"""
SELECT query_id AS passage_id, rank::INT AS rank, record_id AS neighbour_id, (score * score)::INT AS differing_bits
FROM {top(_sign_bits_sql(PASSAGES), _sign_bits_sql(PASSAGES), 10, on="q.id <> r.id")}
"""

SIGN_CODES_WITHIN_RADIUS = f"""
SELECT query_id AS probe_id, record_id AS passage_id, (score * score)::INT AS differing_bits
FROM {top(_sign_bits_sql(PASSAGE_PROBES), _sign_bits_sql(PASSAGES), None)} WHERE differing_bits <= 20
"""

UPDATE_SIGN_CODE_INDEX = f"""
SELECT query_id AS probe_id, rank::INT AS rank, record_id AS person_id, (score * score)::INT AS differing_bits
FROM {top(_sign_bits_sql(OTHER_PROBES), _sign_bits_sql(UPDATED_OTHER_PERSONS), 10)}
"""

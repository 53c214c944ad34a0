"""DuckDB SQL reference queries for the expected output of the ``requests`` jobs."""

from vecspark.jobs.shared_sql import ALL_RECORDS, PERSON_LIFETIMES, finite, point

_CHECKED_CTES = f"""
declared AS (SELECT * FROM (VALUES
    ('Person', ['name', 'age', 'city', 'rating']), ('Product', ['name', 'price']),
    ('Passage', ['topic', 'edition', 'body'])
) d(collection, scalars)),
searchable AS (SELECT * FROM (VALUES
    ('Person', 'embedding', 16, false), ('Person', 'other_embedding', 48, true), ('Passage', 'embedding', 128, true)
) s(collection, vector_field, dim, cosine)),
checked AS (
    SELECT *, CASE
        WHEN scalars IS NULL THEN 'unknown_collection'
        WHEN len(list_filter(filters, lambda f: f.collection IS DISTINCT FROM collection)) > 0 THEN 'foreign_filter'
        WHEN len(list_filter(filters, lambda f: list_contains(scalars, f.field))) < len(filters) THEN 'unknown_field'
        WHEN len(list_filter(filters, lambda f: f.op IN ('eq', 'lt', 'lte', 'gt', 'gte'))) < len(filters)
            THEN 'unknown_op'
        END AS filter_fault, coalesce(filter_fault, CASE
        WHEN vector_field IS NOT NULL AND dim IS NULL THEN 'unknown_vector_field'
        WHEN coalesce(len(query_vector), -1) <> dim THEN 'wrong_length'
        WHEN dim > 0 AND NOT {finite("query_vector")} THEN 'bad_values'
        WHEN cosine AND len(list_filter(query_vector, lambda x: x <> 0)) = 0 THEN 'bad_values'
        WHEN max_rows < 1 THEN 'bad_limit' ELSE 'ok' END) AS status
    FROM (SELECT DISTINCT ON (search_no) * FROM search_requests)
    LEFT JOIN declared USING (collection) LEFT JOIN searchable USING (collection, vector_field))"""


def _comparison_sql(left: str, right: str) -> str:
    ops = {"eq": "=", "lt": "<", "lte": "<=", "gt": ">", "gte": ">="}
    return (
        "CASE f.op "
        + " ".join(
            f"WHEN '{op}' THEN {left} {symbol} {right}" for op, symbol in ops.items()
        )
        + " END"
    )


def _build_matched_ctes(records_sql: str) -> str:
    return f"""{_CHECKED_CTES},
records AS {records_sql},
terms AS (SELECT search_no, collection, len(filters) AS needed, unnest(filters) AS f
          FROM checked WHERE filter_fault IS NULL),
compared AS (
    SELECT search_no, record_id, needed, f,
        CASE f.field WHEN 'name' THEN name WHEN 'city' THEN city WHEN 'topic' THEN topic
            WHEN 'body' THEN body END AS text,
        CASE f.field WHEN 'age' THEN age WHEN 'rating' THEN rating WHEN 'price' THEN price
            WHEN 'edition' THEN edition END AS number
    FROM terms JOIN records USING (collection)),
matched AS (
    SELECT search_no, record_id FROM compared
    WHERE CASE WHEN f.op = 'eq' AND f.text_value IS NULL AND f.number_value IS NULL THEN text IS NULL AND number IS NULL
        ELSE {_comparison_sql("text", "f.text_value")}
            OR (NOT isnan(number) AND NOT isnan(f.number_value) AND {_comparison_sql("number", "f.number_value")}) END
    GROUP BY search_no, record_id, needed HAVING count(*) = needed
    UNION ALL
    SELECT search_no, record_id FROM checked JOIN records USING (collection) WHERE coalesce(len(filters), 0) = 0)"""


_MATCHED_CTES = _build_matched_ctes(ALL_RECORDS)

CHECK_SEARCH_REQUESTS = f"WITH {_CHECKED_CTES} SELECT search_no, status FROM checked"

MATCHING_IDS = f"WITH {_MATCHED_CTES} SELECT search_no, list(record_id) AS ids FROM matched GROUP BY search_no"

COUNT_REQUEST_MATCHES = f"""
WITH {_MATCHED_CTES}
SELECT search_no, CASE WHEN filter_fault IS NULL THEN count(record_id) END AS matches
FROM checked LEFT JOIN matched USING (search_no) GROUP BY search_no, filter_fault
"""

ANSWER_SEARCH_REQUESTS = f"""
WITH {_MATCHED_CTES},
searched AS (
    SELECT 16 AS dim, person_id AS record_id, {point("embedding", 16)} AS v FROM persons
    UNION ALL SELECT 48, person_id, {point("other_embedding", 48, cosine=True)} FROM persons
    UNION ALL SELECT 128, passage_id, {point("embedding", 128, cosine=True)} FROM passages),
ranked AS (
    SELECT search_no, collection, record_id, with_vectors,
        CASE WHEN max_rows IS NULL OR v IS NULL THEN NULL
            WHEN cosine THEN list_cosine_similarity(v, query_vector::DOUBLE[])
            ELSE list_distance(v, query_vector::DOUBLE[]) END AS score,
        row_number() OVER (PARTITION BY search_no ORDER BY if(cosine, -score, score) NULLS LAST, record_id) AS rank
    FROM checked JOIN matched USING (search_no) LEFT JOIN searched USING (dim, record_id)
    WHERE status = 'ok' QUALIFY rank <= max_rows OR max_rows IS NULL)
SELECT search_no, rank, record_id, score, CASE WHEN with_vectors THEN embedding END AS embedding,
       CASE WHEN with_vectors THEN other_embedding END AS other_embedding
FROM ranked JOIN records USING (collection, record_id)
"""

_PERSON_HISTORY = f"""(SELECT 'Person' AS collection, person_id AS record_id, {point("embedding", 16)} AS v, *
    FROM {PERSON_LIFETIMES} UNION ALL BY NAME SELECT * FROM {ALL_RECORDS} WHERE false)"""

REPLAY_CALLS_IN_TIME = f"""
WITH {_build_matched_ctes(_PERSON_HISTORY)},
seen AS (
    SELECT search_no, max_rows, person_id, list_distance(v, {point("query_vector", 16)}) AS distance
    FROM checked JOIN matched USING (search_no) JOIN records USING (record_id)
    WHERE status = 'ok' AND dim = 16 AND v IS NOT NULL
      AND coalesce(inserted_at < sent_at, true) AND coalesce(deleted_at >= sent_at, true))
SELECT search_no, (row_number() OVER (PARTITION BY search_no ORDER BY distance, person_id))::INT AS rank,
       person_id, distance
FROM seen QUALIFY rank <= max_rows
"""

# Every person that matches a similarity request at any point in time, with its score and validity interval.
SCORED_MATCHES_IN_TIME = f"""
WITH {_build_matched_ctes(_PERSON_HISTORY)}
SELECT search_no, sent_at, max_rows, cosine, inserted_at, deleted_at,
       call_no IS NOT NULL AS inserted, coalesce(call_no, person_id) AS source_no,
       coalesce(list_distance(v, {point("query_vector", 16)}),
                list_cosine_similarity({point("other_embedding", 48, True)}, {point("query_vector", 48)})) AS score
FROM checked JOIN matched USING (search_no) JOIN records USING (record_id)
WHERE status = 'ok' AND dim IN (16, 48) AND max_rows > 0 AND score IS NOT NULL
"""

"""DuckDB reference queries for the jobs in ``storage``."""

from vecspark.jobs import shared_sql as shared

REGISTER_COLLECTIONS = f"""
SELECT *, (SELECT count(*) FROM {shared.ALL_RECORDS} r WHERE r.collection = f.collection) AS records
FROM (VALUES
    ('Person', 'name', 1, 'str', NULL, NULL), ('Person', 'age', 2, 'int', NULL, NULL),
    ('Person', 'city', 3, 'str', NULL, NULL), ('Person', 'rating', 4, 'float', NULL, NULL),
    ('Person', 'embedding', 5, 'vector', 16, 'euclidean'), ('Person', 'other_embedding', 6, 'vector', 48, 'cosine'),
    ('Product', 'name', 1, 'str', NULL, NULL), ('Product', 'price', 2, 'float', NULL, NULL),
    ('Passage', 'topic', 1, 'str', NULL, NULL), ('Passage', 'edition', 2, 'int', NULL, NULL),
    ('Passage', 'body', 3, 'str', NULL, NULL), ('Passage', 'embedding', 4, 'vector', 128, 'cosine')
) f(collection, field, field_no, kind, dim, metric)
"""

INSERT_THEN_SEARCH = f"""
WITH stored AS (SELECT row_number() OVER (ORDER BY insert_no) AS person_id, * FROM {shared.VALID_INSERTS}),
candidates AS (SELECT * FROM {shared.points("stored", "person_id", "embedding", 16)} WHERE city = 'Orvendale')
SELECT query_id AS probe_id, person_id, name, score AS distance
FROM {shared.top(shared.PROBES, "candidates", 1)} JOIN stored ON person_id = record_id
"""


def _line_status_sql(scalar_types: dict[str, str], vector_dims: dict[str, int]) -> str:
    field_types = scalar_types | dict.fromkeys(vector_dims, "vector")
    length_mismatches = [
        f"json_type(doc, '$.{k}') = 'ARRAY' AND json_array_length(doc, '$.{k}') <> {n}"
        for k, n in vector_dims.items()
    ]
    return f"""CASE WHEN doc IS NULL THEN 'malformed'
        WHEN NOT {shared.has_keys("doc", field_types)} THEN 'wrong_fields'
        WHEN NOT {shared.has_expected_types("doc", field_types)} THEN 'wrong_type'
        WHEN {" OR ".join(["false", *length_mismatches])} THEN 'wrong_length' ELSE 'inserted' END"""


INGEST_JSON_RECORDS = f"""
WITH checked AS (
    SELECT line_no, collection, CASE collection
        WHEN 'Person' THEN {_line_status_sql(shared.PERSON_SCALARS, {"embedding": 16, "other_embedding": 48})}
        WHEN 'Product' THEN {_line_status_sql(shared.PRODUCT_SCALARS, {})}
        WHEN 'Passage' THEN {_line_status_sql(shared.PASSAGE_SCALARS, {"embedding": 128})}
        ELSE 'unknown_collection' END AS status
    FROM (SELECT *, {shared.json_object("json_text")} AS doc FROM record_lines)),
counters AS (SELECT collection, max(record_id) AS last_id FROM {shared.ALL_RECORDS} GROUP BY collection)
SELECT line_no, collection, status, CASE WHEN status = 'inserted'
    THEN coalesce(last_id, 0) + row_number() OVER (PARTITION BY collection, status ORDER BY line_no) END AS record_id
FROM checked LEFT JOIN counters USING (collection)
"""

APPEND_WITH_SEQUENTIAL_IDS = (
    f"SELECT * FROM {shared.APPENDED_PERSONS} UNION ALL BY NAME SELECT * FROM persons"
)

SAVE_AND_LOAD_DATABASE = f"""
SELECT *, max(record_id) OVER (PARTITION BY collection) + 1 AS next_id FROM {shared.ALL_RECORDS}
"""

RESUME_INSERTS_AFTER_RELOAD = f"""
SELECT insert_no, CASE WHEN sent_at < TIMESTAMPTZ '2024-03-16 00:00:00+00' THEN 1 ELSE 2 END AS session_no,
       {shared.LAST_PERSON_ID} + row_number() OVER (ORDER BY session_no, insert_no) AS person_id, name
FROM {shared.VALID_INSERTS}
"""

DELETE_RECORDS = f"""
SELECT collection, record_id, coalesce(name, topic) AS label
FROM {shared.ALL_RECORDS} ANTI JOIN {shared.DELETED_IDS} USING (collection, record_id)
"""

CHECK_DELETE_REQUESTS = f"""
WITH calls AS (
    SELECT DISTINCT delete_no, coalesce(collection, held_collection) AS target, coalesce(record_id, held_id) AS id,
        (collection IS NOT NULL AND record_id IS NOT NULL AND held_collection IS NULL AND held_id IS NULL)
        OR (held_collection IS NOT NULL AND collection IS NULL AND record_id IS NULL) AS well_formed
    FROM delete_requests)
SELECT delete_no, CASE
    WHEN NOT well_formed THEN 'bad_arguments'
    WHEN target NOT IN ('Person', 'Product', 'Passage') THEN 'unknown_collection'
    WHEN record_id IS NULL OR delete_no > min(delete_no) OVER (PARTITION BY well_formed, target, id) THEN 'not_found'
    ELSE 'deleted' END AS status
FROM calls LEFT JOIN {shared.ALL_RECORDS} ON collection = target AND record_id = id
"""

DELETE_FILTERED_RECORDS = (
    "SELECT * FROM passages WHERE edition IS NULL OR edition >= 2015"
)

COLLECTION_LIFECYCLE = f"""
SELECT query_id AS probe_id, rank::INT AS rank, record_id AS person_id, score AS distance,
       record_id > {shared.LAST_PERSON_ID} AS inserted
FROM {shared.top(shared.PROBES, shared.usable(shared.UPDATED_PERSONS), 10)}
"""

_REMAINING_PERSON_POINTS = shared.points(
    shared.REMAINING_PERSONS, "person_id", "embedding", 16
)
SEARCH_AFTER_ERASING = shared.select_hits_as(
    shared.top(shared.PROBES, _REMAINING_PERSON_POINTS, 10),
    "probe_id",
    "person_id",
    "distance",
)

_EARLY_DELETE_REQUESTS = "(SELECT * FROM delete_requests WHERE sent_at < TIMESTAMPTZ '2024-03-21 00:00:00+00')"
EXPIRE_OLD_VERSIONS = f"""
SELECT * EXCLUDE (gone, next_id), CASE WHEN gone THEN [3] ELSE [3, 4] END AS versions, next_id
FROM ({SAVE_AND_LOAD_DATABASE})
ANTI JOIN {shared.DELETED_IDS.replace("delete_requests", _EARLY_DELETE_REQUESTS)} USING (collection, record_id)
LEFT JOIN (SELECT *, true AS gone FROM {shared.DELETED_IDS}) USING (collection, record_id)
"""

"""DuckDB SQL reference queries for the expected output of the ``services`` jobs."""

from vecspark.jobs import shared_sql as shared

LATEST_POINTS = f"""(
    SELECT *, {shared.json_object("payload")} AS doc,
        list_filter(vectors, lambda e: e.name = 'embedding')[1].elements AS embedding,
        list_filter(vectors, lambda e: e.name = 'other_embedding')[1].elements AS other_embedding
    FROM service_points QUALIFY dump_no = max(dump_no) OVER (PARTITION BY collection, point_id))"""


def payload_matches_schema(field_types: dict[str, str]) -> str:
    return f"{shared.has_keys('doc', field_types)} AND {shared.has_expected_types('doc', field_types)}"


_VALID_POINTS = f"""(
    SELECT * FROM {LATEST_POINTS} WHERE CASE collection
        WHEN 'Person' THEN {payload_matches_schema(shared.PERSON_SCALARS)}
            AND coalesce(len(embedding), 16) = 16 AND coalesce(len(other_embedding), 48) = 48
        WHEN 'Product' THEN {payload_matches_schema(shared.PRODUCT_SCALARS)}
        WHEN 'passage' THEN {payload_matches_schema(shared.PASSAGE_SCALARS)}
            AND coalesce(len(vector_values), 0) IN (0, 128) END)"""

IMPORT_NAMED_VECTOR_POINTS = f"""
SELECT point_id, doc ->> 'name' AS name, (doc ->> 'age')::BIGINT AS age, doc ->> 'city' AS city,
       (doc ->> 'rating')::DOUBLE AS rating, embedding, other_embedding
FROM {_VALID_POINTS} WHERE collection = 'Person'
"""

IMPORT_SINGLE_VECTOR_ROWS = f"""
SELECT point_id, doc ->> 'topic' AS topic, (doc ->> 'edition')::BIGINT AS edition, doc ->> 'body' AS body,
       CASE WHEN len(vector_values) > 0 THEN vector_values END AS embedding
FROM {_VALID_POINTS} WHERE collection = 'passage'
"""

MIGRATE_SERVICE_TO_STORE = f"""
SELECT replace(collection, 'passage', 'Passage') AS collection, point_id,
       row_number() OVER (PARTITION BY collection ORDER BY dump_no) AS record_id,
       coalesce(doc ->> 'name', doc ->> 'topic') AS label
FROM {_VALID_POINTS}
"""

MERGE_POINT_WRITES = """
SELECT collection, point_id, vectors, vector_values, payload, write_no
FROM (SELECT *, 'upsert' AS op FROM service_points
      UNION ALL BY NAME SELECT * FROM point_writes WHERE op IN ('upsert', 'delete'))
QUALIFY op = 'upsert'
    AND row_number() OVER (PARTITION BY collection, point_id ORDER BY write_no DESC NULLS LAST, dump_no DESC) = 1
"""

SEARCH_SERVICE_POINTS = f"""
WITH aged AS (
    SELECT id, v, payload, try_cast(doc ->> 'age' AS DOUBLE) AS age
    FROM {shared.usable(shared.points(LATEST_POINTS, "point_id", "embedding", 16))}
    WHERE collection = 'Person' AND {shared.has_expected_types("doc", {"age": "float"})})
SELECT query_id AS probe_id, rank::INT AS rank, id AS point_id, score * score AS squared_distance, payload
FROM {shared.top(shared.PROBES, "aged", 10, on="r.age >= q.min_age")} JOIN aged ON id = record_id
"""

VERIFY_TYPED_EXPORT = f"""
SELECT collection, record_id, CASE
    WHEN len(embedding) <> if(collection = 'Person', 16, 128) OR len(other_embedding) <> 48
        OR NOT {shared.finite("embedding")} OR NOT {shared.finite("other_embedding")} THEN 'rejected'
    WHEN age::DOUBLE::HUGEINT <> age OR edition::DOUBLE::HUGEINT <> edition THEN 'changed'
    ELSE 'intact' END AS status
FROM {shared.ALL_RECORDS}
"""


def _object_import_status_sql(
    collection: str, scalar_types: dict[str, str], vector_dims: dict[str, int]
) -> str:
    props = {
        name: f"list_filter(properties, lambda p: p.name = '{name}')[-1]"
        for name in scalar_types
    }
    values = {
        name: f"list_filter(vectors, lambda v: v.name = '{name}')[1].elements"
        for name in vector_dims
    }
    checks = []
    for name, field_type in scalar_types.items():
        expected, other = (
            ("text", "number") if field_type == "str" else ("number", "text")
        )
        values[name] = value = f"{props[name]}.{expected}_value"
        checks.append(
            f"coalesce({props[name]}.data_type = '{expected}', false) AND {props[name]}.{other}_value IS NULL"
        )
        if field_type == "int":
            checks.append(
                f"coalesce({value} = floor({value}) AND {value} >= -pow(2, 63) AND {value} < pow(2, 63), true)"
            )
            values[name] = f"try_cast({value} AS BIGINT)"
    prop_names = (
        "list_transform(coalesce(properties, []), lambda p: coalesce(p.name, ''))"
    )
    return f"""SELECT collection, object_id, CASE
            WHEN list_sort(list_distinct({prop_names})) <> {sorted(scalar_types)} THEN 'wrong_fields'
            WHEN NOT ({" AND ".join(checks)}) THEN 'wrong_type'
            WHEN {" OR ".join(["false", *(f"len({values[name]}) <> {dim}" for name, dim in vector_dims.items())])}
                THEN 'wrong_length' ELSE 'imported' END AS status,
        {", ".join(f"CASE WHEN status = 'imported' THEN {value} END AS {name}" for name, value in values.items())}
        FROM latest WHERE collection = '{collection}'"""


IMPORT_TYPED_OBJECTS = f"""
WITH latest AS (SELECT DISTINCT ON (collection, object_id) * FROM typed_objects ORDER BY dump_no DESC)
SELECT collection, object_id, status, name, age, city, rating, price, topic, edition, body, embedding, other_embedding
FROM ({_object_import_status_sql("Person", shared.PERSON_SCALARS, {"embedding": 16, "other_embedding": 48})}
    UNION ALL BY NAME {_object_import_status_sql("Product", shared.PRODUCT_SCALARS, {})}
    UNION ALL BY NAME {_object_import_status_sql("Passage", shared.PASSAGE_SCALARS, {"embedding": 128})}
    UNION ALL BY NAME SELECT collection, object_id, 'unknown_collection' AS status FROM latest
        WHERE collection NOT IN ('Person', 'Product', 'Passage'))
"""

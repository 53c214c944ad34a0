"""DuckDB SQL fragments shared by the jobs' reference queries. Searches compare all pairs, so keep inputs small."""

from __future__ import annotations


def finite(vector: str) -> str:
    return f"len(list_filter({vector}, lambda x: isfinite(x))) = len({vector})"


def point(vector: str, dim: int | str, cosine: bool = False) -> str:
    """Return SQL that converts a vector to double precision, or to null if it is invalid."""
    nonzero_check = (
        f" AND len(list_filter({vector}, lambda x: x <> 0)) > 0" if cosine else ""
    )
    valid_vector = f"CASE WHEN len({vector}) = {dim} AND {finite(vector)}{nonzero_check} THEN {vector} END"
    # Copy instead of casting: DuckDB's distance functions reject a column with null elements, even in filtered-out rows.
    return f"list_transform({valid_vector}, lambda x: x::DOUBLE)"


def points(
    table: str, id_column: str, vector: str, dim: int, cosine: bool = False
) -> str:
    """Return a subquery that adds the ID column as ``id`` and the validated vector as ``v``."""
    return (
        f"(SELECT {id_column} AS id, {point(vector, dim, cosine)} AS v, * FROM {table})"
    )


def usable(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE v IS NOT NULL)"


def first_valid_vector(table: str) -> str:
    return f"(SELECT * FROM {usable(table)} ORDER BY id LIMIT 1)"


def unit(vector: str) -> str:
    return f"list_transform({vector}, lambda x: x / sqrt(list_dot_product({vector}, {vector})))"


def top(
    queries: str, records: str, k: int | None, cosine: bool = False, on: str = "true"
) -> str:
    """Return a subquery for the top-k records (alias ``r``) of each valid query (alias ``q``).

    The output columns are ``query_id``, ``rank``, ``record_id`` and ``score``.
    """
    score_function, sort_order = (
        ("list_cosine_similarity", "DESC") if cosine else ("list_distance", "ASC")
    )
    return f"""(SELECT * FROM (
        SELECT query_id,
               row_number() OVER (PARTITION BY query_id ORDER BY score {sort_order} NULLS LAST, record_id) AS rank,
               record_id, score
        FROM (SELECT q.id AS query_id, r.id AS record_id, {score_function}(q.v, r.v) AS score
              FROM {usable(queries)} q JOIN {records} r ON {on}))
        {"" if k is None else f"WHERE rank <= {k}"})"""


def select_hits_as(hits: str, query_id: str, record_id: str, score: str) -> str:
    return f"SELECT query_id AS {query_id}, rank::INT AS rank, record_id AS {record_id}, score AS {score} FROM {hits}"


def json_object(text: str) -> str:
    """Return SQL that parses text as a JSON object, yielding null for any other input."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def has_keys(document: str, field_types: dict[str, str]) -> str:
    return f"list_sort(list_distinct(json_keys({document}))) = {sorted(field_types)}"


def has_expected_types(document: str, field_types: dict[str, str]) -> str:
    numeric_types = "('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"

    def build_type_check(key: str, field_type: str) -> str:
        actual_type = f"json_type({document}, '$.{key}')"
        number = f"try_cast({document} ->> '{key}' AS DOUBLE)"
        element_types = f"json_type({document}, '$.{key}[*]')"
        return {
            "str": f"{actual_type} IN ('NULL', 'VARCHAR')",
            "float": f"{actual_type} IN {numeric_types}",
            "int": f"{actual_type} IN {numeric_types} AND coalesce({number} = floor({number}), true)",
            "vector": f"""{actual_type} IN ('NULL', 'ARRAY')
                AND coalesce(len(list_filter({element_types}, lambda t: t NOT IN {numeric_types})), 0) = 0""",
        }[field_type]

    return (
        "("
        + " AND ".join(
            build_type_check(key, field_type) for key, field_type in field_types.items()
        )
        + ")"
    )


PERSON_SCALARS = {"name": "str", "age": "int", "city": "str", "rating": "float"}
PRODUCT_SCALARS = {"name": "str", "price": "float"}
PASSAGE_SCALARS = {"topic": "str", "edition": "int", "body": "str"}

PERSONS = points("persons", "person_id", "embedding", 16)
OTHER_PERSONS = points("persons", "person_id", "other_embedding", 48, cosine=True)
PASSAGES = points("passages", "passage_id", "embedding", 128, cosine=True)
PROBES = points("probes", "probe_id", "embedding", 16)
OTHER_PROBES = points("probes", "probe_id", "other_embedding", 48, cosine=True)
PASSAGE_PROBES = points("probes", "probe_id", "passage_embedding", 128, cosine=True)
PIVOTS = usable(points("cell_pivots", "pivot_id", "embedding", 16))

INSERTS = "(SELECT DISTINCT ON (insert_no) * FROM new_persons)"
NEW_PERSONS = points(INSERTS, "insert_no", "embedding", 16)
VALID_INSERTS = f"""(SELECT * FROM {INSERTS}
    WHERE coalesce(len(embedding), 16) = 16 AND coalesce(len(other_embedding), 48) = 48)"""
LAST_PERSON_ID = "(SELECT coalesce(max(person_id), 0) FROM persons)"
APPENDED_PERSONS = f"""(
    SELECT {LAST_PERSON_ID} + row_number() OVER (ORDER BY insert_no) AS person_id, * EXCLUDE (sent_at)
    FROM {VALID_INSERTS})"""

DELETED_IDS = """(
    SELECT collection, record_id FROM delete_requests WHERE held_collection IS NULL AND held_id IS NULL
    UNION SELECT held_collection, held_id FROM delete_requests WHERE collection IS NULL AND record_id IS NULL)"""
REMAINING_PERSONS = f"""(SELECT * FROM persons
    ANTI JOIN {DELETED_IDS} d ON d.collection = 'Person' AND d.record_id = person_id)"""
_PERSONS_AFTER_WRITES = f"(SELECT * FROM {REMAINING_PERSONS} UNION ALL BY NAME SELECT * FROM {APPENDED_PERSONS})"
UPDATED_PERSONS = points(_PERSONS_AFTER_WRITES, "person_id", "embedding", 16)
UPDATED_OTHER_PERSONS = points(
    _PERSONS_AFTER_WRITES, "person_id", "other_embedding", 48, cosine=True
)

_WRITES = "(SELECT DISTINCT ON (call_no) * FROM person_writes)"
_DELETES = f"(SELECT * FROM {_WRITES} WHERE op = 'delete' AND (record_id IS NULL) <> (held_call_no IS NULL))"
PERSON_LIFETIMES = f"""(
    SELECT *, (SELECT min(sent_at) FROM {_DELETES} WHERE record_id = person_id) AS deleted_at FROM persons
    UNION ALL BY NAME
    SELECT {LAST_PERSON_ID} + row_number() OVER (ORDER BY call_no) AS person_id, call_no, sent_at AS inserted_at,
           name, age, city, rating, embedding, other_embedding,
           (SELECT min(d.sent_at) FROM {_DELETES} d WHERE d.held_call_no = i.call_no AND d.call_no > i.call_no)
               AS deleted_at
    FROM {_WRITES} i
    WHERE op = 'insert' AND coalesce(len(embedding), 16) = 16 AND coalesce(len(other_embedding), 48) = 48)"""
PERSONS_AFTER_MIXED_WRITES = (
    f"(SELECT * FROM {PERSON_LIFETIMES} WHERE deleted_at IS NULL)"
)

ALL_RECORDS = """(
    SELECT collection, record_id, name, age, city, rating, price, topic, edition, body, embedding, other_embedding
    FROM (SELECT 'Person' AS collection, person_id AS record_id, * FROM persons
          UNION ALL BY NAME SELECT 'Product' AS collection, product_id AS record_id, * FROM products
          UNION ALL BY NAME SELECT 'Passage' AS collection, passage_id AS record_id, * FROM passages))"""

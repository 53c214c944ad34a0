"""DuckDB SQL reference queries for the expected output of the ``matching`` jobs."""

from vecspark.jobs import shared_sql as shared
from vecspark.jobs.services_sql import LATEST_POINTS, payload_matches_schema


def _vectors_close_sql(left: str, right: str, infinities: bool = False) -> str:
    """Build a predicate that checks whether two vectors are both null or equal within a tolerance relative to ``right``."""
    a, b = "pair[1]::DOUBLE", "pair[2]::DOUBLE"
    is_close = f"(isfinite({a}) AND isfinite({b}) AND abs({a} - {b}) <= 1e-8 + 1e-5 * abs({b}))"
    is_close += f" OR (isinf({a}) AND {a} = {b})" if infinities else ""
    return f"""({left} IS NULL AND {right} IS NULL OR len({left}) = len({right})
        AND len(list_filter(list_zip({left}, {right}), lambda pair: {is_close})) = len({right}))"""


_SCALAR_JOIN_CONDITION = " AND ".join(
    f"n.{name} IS NOT DISTINCT FROM p.{name}" for name in shared.PERSON_SCALARS
)

FIND_ALREADY_STORED = f"""
SELECT insert_no, count(person_id) AS equal_records, min(person_id) AS first_person_id
FROM {shared.INSERTS} LEFT JOIN (
    SELECT insert_no, person_id FROM {shared.INSERTS} n JOIN persons p ON {_SCALAR_JOIN_CONDITION}
    WHERE isnan(p.rating) IS NOT TRUE AND {_vectors_close_sql("n.embedding", "p.embedding", infinities=True)}
        AND {_vectors_close_sql("n.other_embedding", "p.other_embedding", infinities=True)}) USING (insert_no)
GROUP BY insert_no
"""

MATCH_CLOSE_VECTORS = f"""
SELECT insert_no, count(person_id) AS close_vectors, min(person_id) AS first_person_id
FROM {shared.INSERTS} LEFT JOIN (
    SELECT insert_no, person_id FROM {shared.usable(shared.NEW_PERSONS)} n JOIN {shared.usable(shared.PERSONS)} p
        ON n.v[1] BETWEEN p.v[1] - 1e-4 * (1 + abs(p.v[1])) AND p.v[1] + 1e-4 * (1 + abs(p.v[1]))
    WHERE {_vectors_close_sql("n.v", "p.v")}) USING (insert_no)
GROUP BY insert_no
"""

RECONCILE_STORE_WITH_SERVICE = f"""
WITH points AS (SELECT * FROM {LATEST_POINTS} WHERE collection = 'Person'),
readable AS (
    SELECT dump_no, doc ->> 'name' AS name, try_cast(doc ->> 'age' AS BIGINT) AS age, doc ->> 'city' AS city,
           try_cast(doc ->> 'rating' AS DOUBLE) AS rating, embedding, other_embedding
    FROM points WHERE {payload_matches_schema(shared.PERSON_SCALARS)}),
scaled AS (
    SELECT * REPLACE (coalesce({shared.unit("v")}, other_embedding) AS other_embedding)
    FROM (SELECT *, {shared.point("other_embedding", "len(other_embedding)", cosine=True)} AS v FROM persons)),
pairs AS (
    SELECT dump_no, person_id FROM readable n JOIN scaled p ON {_SCALAR_JOIN_CONDITION}
    WHERE {_vectors_close_sql("n.embedding", "p.embedding")} AND {_vectors_close_sql("n.other_embedding", "p.other_embedding")})
SELECT 'store' AS side, person_id AS row_id, count(dump_no) AS equal_rows
FROM persons LEFT JOIN pairs USING (person_id) GROUP BY person_id
UNION ALL SELECT 'service', dump_no, count(person_id) FROM points LEFT JOIN pairs USING (dump_no) GROUP BY dump_no
"""

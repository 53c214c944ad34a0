"""DuckDB reference queries for the jobs in ``streams``. Each processes the entire log as a single batch."""

from vecspark.jobs.cells_sql import cell_assignment_sql
from vecspark.jobs.requests_sql import ANSWER_SEARCH_REQUESTS
from vecspark.jobs.shared_sql import (
    NEW_PERSONS,
    PERSONS_AFTER_MIXED_WRITES,
    PROBES,
    REMAINING_PERSONS,
    select_hits_as,
    points,
    top,
    usable,
)

STREAM_DELETES = f"SELECT * FROM {REMAINING_PERSONS}"

STREAM_POINT_WRITES = """
SELECT collection, point_id, write_no, vectors, vector_values, payload
FROM point_writes WHERE op IN ('upsert', 'delete')
QUALIFY op = 'upsert' AND row_number() OVER (PARTITION BY collection, point_id ORDER BY write_no DESC) = 1
"""

STREAM_SEARCH_REQUESTS = f"""
SELECT search_no, rank::INT AS rank, record_id AS passage_id, score AS similarity FROM ({ANSWER_SEARCH_REQUESTS})
WHERE search_no IN (
    SELECT search_no FROM search_requests WHERE collection = 'Passage' AND vector_field = 'embedding' AND max_rows >= 1)
"""

STREAM_STANDING_SEARCHES = select_hits_as(
    top(PROBES, usable(NEW_PERSONS), 10, on="r.age >= q.min_age"),
    "probe_id",
    "insert_no",
    "distance",
)

STREAM_CELL_INDEX = (
    f"SELECT id AS insert_no, * EXCLUDE (id) FROM {cell_assignment_sql(NEW_PERSONS)}"
)

# The streaming job returns the same rows, except that inserted records' IDs depend on micro-batch boundaries.
CELLS_AFTER_MIXED_WRITES = f"""
SELECT call_no IS NOT NULL AS inserted, coalesce(call_no, person_id) AS source_no, person_id,
       name, age, city, rating, embedding, other_embedding, cell, distance
FROM {PERSONS_AFTER_MIXED_WRITES}
LEFT JOIN {cell_assignment_sql(points(PERSONS_AFTER_MIXED_WRITES, "person_id", "embedding", 16))} ON id = person_id
"""

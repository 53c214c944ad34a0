"""DuckDB reference queries for the jobs in ``cells``."""

from vecspark.jobs.shared_sql import (
    LAST_PERSON_ID,
    PERSONS,
    PIVOTS,
    PROBES,
    UPDATED_PERSONS,
    select_hits_as,
    top,
    usable,
)


def cell_assignment_sql(records: str) -> str:
    """Build SQL that assigns each valid record to its nearest pivot's cell and adds the cell's size and radius."""
    return f"""(
        SELECT query_id AS id, record_id AS cell, score AS distance,
               count(*) OVER (PARTITION BY record_id) AS cell_size,
               max(score) OVER (PARTITION BY record_id) AS cell_radius
        FROM {top(records, PIVOTS, 1)})"""


ASSIGN_TO_PIVOT_CELLS = f"""
SELECT person_id, a.* EXCLUDE (id) FROM persons LEFT JOIN {cell_assignment_sql(PERSONS)} a ON id = person_id
"""

PIVOT_CELL_SEARCH = f"""
WITH scored AS (
    SELECT probe_id, person_id, cell, list_distance(q.v, r.v) AS distance
    FROM {top(PROBES, PIVOTS, 4)} probed JOIN {cell_assignment_sql(PERSONS)} a ON a.cell = probed.record_id
    JOIN {PROBES} q ON q.id = probed.query_id JOIN {PERSONS} r ON r.id = a.id)
SELECT probe_id, (row_number() OVER (PARTITION BY probe_id ORDER BY distance, person_id))::INT AS rank,
       * EXCLUDE (probe_id)
FROM scored QUALIFY rank <= 10
"""

UPDATE_CELL_INDEX = f"""
SELECT id AS person_id, cell, distance, id > {LAST_PERSON_ID} AS inserted FROM {cell_assignment_sql(UPDATED_PERSONS)}
"""

RECALL_BY_PROBED_CELLS = f"""
WITH placed AS {cell_assignment_sql(PERSONS)},
true_hits AS (
    SELECT query_id, cell, count(*) AS hits
    FROM {top(PROBES, usable(PERSONS), 10)} JOIN placed ON id = record_id GROUP BY ALL),
cells AS (
    SELECT query_id, rank, coalesce(hits, 0) AS hits, coalesce(cell_size, 0) AS size
    FROM (SELECT query_id, rank, record_id AS cell FROM {top(PROBES, PIVOTS, None)})
    LEFT JOIN true_hits USING (query_id, cell) LEFT JOIN (SELECT DISTINCT cell, cell_size FROM placed) USING (cell)),
per_probe AS (
    SELECT probed_cells, sum(hits) FILTER (rank <= probed_cells) / sum(hits) AS recall,
           sum(size) FILTER (rank <= probed_cells) / sum(size) AS share
    FROM cells, unnest([1, 2, 4, 8, 16, 32]) efforts(probed_cells) GROUP BY query_id, probed_cells HAVING sum(size) > 0)
SELECT probed_cells, avg(recall) AS mean_recall, min(recall) AS min_recall, avg(share) AS read_share
FROM per_probe GROUP BY probed_cells
"""

PRUNED_EXACT_SEARCH = select_hits_as(
    top(PROBES, usable(PERSONS), 10), "probe_id", "person_id", "distance"
)

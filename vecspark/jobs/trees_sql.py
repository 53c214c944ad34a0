"""DuckDB reference queries for the jobs in ``trees``."""

from vecspark.jobs.shared_sql import (
    PERSONS,
    PROBES,
    UPDATED_PERSONS,
    select_hits_as,
    top,
    usable,
)


def _top_ten_neighbors_sql(persons: str, join_condition: str = "true") -> str:
    return select_hits_as(
        top(PROBES, usable(persons), 10, on=join_condition),
        "probe_id",
        "person_id",
        "distance",
    )


UPDATE_BOX_TREE = _top_ten_neighbors_sql(UPDATED_PERSONS)

FILTERED_BOX_SEARCH = f"""
SELECT *, 'age' AS filter_on FROM ({_top_ten_neighbors_sql(PERSONS, "r.age >= q.min_age")})
UNION ALL SELECT *, 'city' FROM ({_top_ten_neighbors_sql(PERSONS, "q.city IS NOT DISTINCT FROM r.city")})
"""

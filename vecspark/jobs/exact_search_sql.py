"""DuckDB SQL reference queries for the expected output of the ``exact_search`` jobs."""

from vecspark.jobs.shared_sql import (
    NEW_PERSONS,
    OTHER_PERSONS,
    OTHER_PROBES,
    PASSAGE_PROBES,
    PASSAGES,
    PERSONS,
    PROBES,
    REMAINING_PERSONS,
    first_valid_vector,
    select_hits_as,
    point,
    points,
    top,
    unit,
    usable,
)

DISTANCES_TO_QUERY = f"""
SELECT person_id, list_distance(q.v, {point("r.other_embedding", 48)}) AS euclidean,
       euclidean * euclidean AS squared_euclidean,
       list_cosine_similarity(q.v, r.v) AS cosine, sqrt(2 - 2 * cosine) AS angular
FROM {first_valid_vector(OTHER_PROBES)} q, {OTHER_PERSONS} r
"""

NEAREST_EUCLIDEAN = f"""
SELECT rank::INT AS rank, person_id, name, age, city, rating, score AS distance
FROM {top(first_valid_vector(PROBES), PERSONS, 10)} JOIN persons ON person_id = record_id
"""

NEAREST_COSINE = f"""
SELECT rank::INT AS rank, passages.*, score AS similarity
FROM {top(first_valid_vector(PASSAGE_PROBES), PASSAGES, 10, cosine=True)} JOIN passages ON passage_id = record_id
"""

_EMBEDDINGS = points("embeddings", "vec_id", "embedding", 64)

NEAREST_FILTERED = f"""
SELECT rank::INT AS rank, vec_id, label, score AS distance
FROM {top(first_valid_vector(_EMBEDDINGS), _EMBEDDINGS, 5, on="r.label >= 2")} JOIN embeddings ON vec_id = record_id
"""

RANK_ALL_RECORDS = f"""
SELECT record_id AS person_id, rank, score AS similarity
FROM {top(first_valid_vector(OTHER_PROBES), OTHER_PERSONS, None, cosine=True)}
"""

BATCH_NEAREST_EUCLIDEAN = select_hits_as(
    top(PROBES, PERSONS, 10), "probe_id", "person_id", "distance"
)

BATCH_NEAREST_COSINE = select_hits_as(
    top(PASSAGE_PROBES, PASSAGES, 100, cosine=True),
    "probe_id",
    "passage_id",
    "similarity",
)

BATCH_NEAREST_FILTERED = select_hits_as(
    top(
        OTHER_PROBES,
        OTHER_PERSONS,
        10,
        cosine=True,
        on="q.city IS NOT DISTINCT FROM r.city AND r.age >= q.min_age",
    ),
    "probe_id",
    "person_id",
    "similarity",
)

NEAREST_BY_DECLARED_METRIC = f"""
SELECT query_id AS probe_id, field, rank::INT AS rank, metric, record_id AS person_id, score FROM (
    SELECT *, 'embedding' AS field, 'euclidean' AS metric FROM {top(PROBES, PERSONS, 3)}
    UNION ALL SELECT *, 'other_embedding', 'cosine' FROM {top(OTHER_PROBES, OTHER_PERSONS, 3, cosine=True)})
"""

NEAREST_ON_UNIT_VECTORS = f"""
WITH unit_probes AS (SELECT id, {unit("v")} AS v FROM {OTHER_PROBES}),
unit_persons AS (SELECT id, {unit("v")} AS v FROM {usable(OTHER_PERSONS)})
SELECT query_id AS probe_id, rank::INT AS rank, id AS person_id, score AS distance, v AS unit_vector
FROM {top("unit_probes", "unit_persons", 10)} JOIN unit_persons ON id = record_id
"""

SELF_SEARCH = select_hits_as(
    top(PASSAGES, usable(PASSAGES), 3, cosine=True),
    "passage_id",
    "neighbour_id",
    "similarity",
)

_COSINE_EMBEDDINGS = usable(
    points("embeddings", "vec_id", "embedding", 64, cosine=True)
)

MOST_SIMILAR_EMBEDDINGS = select_hits_as(
    top(_COSINE_EMBEDDINGS, _COSINE_EMBEDDINGS, 5, cosine=True),
    "vec_id",
    "neighbour_id",
    "similarity",
)

NEAREST_JOIN = select_hits_as(
    top(NEW_PERSONS, usable(PERSONS), 3), "insert_no", "person_id", "distance"
)

NEAREST_WITHIN_CITY = select_hits_as(
    top(
        PERSONS,
        usable(PERSONS),
        3,
        on="q.city IS NOT DISTINCT FROM r.city AND q.id <> r.id",
    ),
    "person_id",
    "neighbour_id",
    "distance",
)

SIMILAR_TO_FETCHED = f"""
WITH fetched AS (SELECT * FROM {PASSAGES} SEMI JOIN id_lookups ON collection = 'Passage' AND record_id = id)
SELECT query_id AS passage_id, rank::INT AS rank, record_id AS neighbour_id, topic, score AS similarity
FROM {top("fetched", usable(PASSAGES), 10, cosine=True, on="q.id <> r.id")} JOIN passages p ON p.passage_id = record_id
"""

RERANK_BY_SECOND_VECTOR = f"""
WITH scored AS (
    SELECT q.probe_id, r.person_id, s.rank::INT AS shortlist_rank, s.score AS distance,
           list_cosine_similarity(q.v, r.v) AS similarity
    FROM {top(PROBES, usable(PERSONS), 100)} s
    JOIN {usable(OTHER_PROBES)} q ON q.id = s.query_id JOIN {OTHER_PERSONS} r ON r.id = s.record_id)
SELECT probe_id,
       (row_number() OVER (PARTITION BY probe_id ORDER BY similarity DESC NULLS LAST, person_id))::INT AS rank,
       * EXCLUDE (probe_id)
FROM scored QUALIFY rank <= 10
"""

REFRESH_SAVED_RESULTS = f"""
WITH survivors AS {usable(points(REMAINING_PERSONS, "person_id", "embedding", 16))}
SELECT query_id AS probe_id, record_id AS person_id, earlier.rank::INT AS old_rank, later.rank::INT AS new_rank,
       coalesce(earlier.score, later.score) AS distance
FROM {top(PROBES, usable(PERSONS), 10)} earlier
FULL JOIN {top(PROBES, "survivors", 10)} later USING (query_id, record_id)
"""

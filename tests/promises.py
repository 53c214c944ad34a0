"""Invariant checks for jobs without a single expected output. Each takes the job result and the input table folder."""

import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.brute_force import Points, box_tree, is_usable, recall
from tests.compare import assert_same_rows, run_sql, same_value
from vecspark.jobs import requests_sql, shared_sql, streams_sql
from vecspark.jobs.tables import COLLECTION_TABLES, PASSAGE, PERSON
from vecspark.schema import names

UUID_4 = re.compile(
    r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)

PERSONS = ("persons", "embedding", 16)
OTHER_PERSONS = ("persons", "other_embedding", 48, True)
PASSAGES = ("passages", "embedding", 128, True)
PROBES = ("probes", "embedding", 16)
OTHER_PROBES = ("probes", "other_embedding", 48, True)
PASSAGE_PROBES = ("probes", "passage_embedding", 128, True)

STRATEGIES = ("exact", "pruned", "cells", "codes", "forest", "graph")

JOB_CHECKS = {}


def promise(check):
    JOB_CHECKS[check.__name__] = check
    return check


def read_rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_unique_uuids(column):
    values = column.to_pylist()
    assert len(set(values)) == len(values) and all(map(UUID_4.fullmatch, values))


def assert_same_by_key(actual_rows, expected, *key_cols):
    assert len(actual_rows) == len(expected)
    assert same_value(
        {tuple(row.pop(name) for name in key_cols): row for row in actual_rows},
        expected,
    )


def assert_at_least(value, minimum):
    assert value >= minimum
    return value


def make_search_check(queries, records, minimum=0.9, exclude_self=False):
    def check(result, folder):
        points = Points.read(folder, *queries), Points.read(folder, *records)
        has_similarity = "similarity" in result.column_names
        return assert_at_least(
            recall(
                to_tuples(result),
                *points,
                10,
                has_similarity,
                exclude_self=exclude_self,
            ),
            minimum,
        )

    return check


@promise
def update_neighbour_graph(result, folder):
    remaining = Points(
        to_tuples(
            run_sql(
                folder,
                f"SELECT person_id, embedding FROM {shared_sql.REMAINING_PERSONS}",
            )
        ),
        16,
    )
    return assert_at_least(
        recall(to_tuples(result), remaining, remaining, 10, exclude_self=True), 0.9
    )


def load_stored_and_new_persons(folder):
    union_sql = " UNION ALL ".join(
        f"SELECT person_id, embedding FROM {t}"
        for t in ("persons", shared_sql.APPENDED_PERSONS)
    )
    return Points(to_tuples(run_sql(folder, union_sql)), 16)


@promise
def extend_neighbour_graph(result, folder):
    persons = load_stored_and_new_persons(folder)
    return assert_at_least(
        recall(to_tuples(result), persons, persons, 10, exclude_self=True), 0.9
    )


@promise
def extend_tree_forest(result, folder):
    return assert_at_least(
        recall(
            to_tuples(result),
            Points.read(folder, *PROBES),
            load_stored_and_new_persons(folder),
            10,
        ),
        0.9,
    )


@promise
def approx_filtered_search(result, folder, minimum=0.9):
    queries = Points.read(folder, *OTHER_PROBES)
    records = Points.read(folder, *OTHER_PERSONS)
    probes = {row["probe_id"]: row for row in read_rows(folder, "probes")}
    persons = {row["person_id"]: row for row in read_rows(folder, "persons")}
    ages = np.array([persons[key]["age"] for key in records.ids], float)
    cities = np.array([persons[key]["city"] for key in records.ids], object)
    filters = {
        "age": lambda probe: ages >= np.array(probes[probe]["min_age"], float),
        "city": lambda probe: cities == probes[probe]["city"],
    }
    hits = {
        name: [(row[0], *row[2:]) for row in to_tuples(result) if row[1] == name]
        for name in filters
    }
    return [
        assert_at_least(
            recall(hits[name], queries, records, 10, True, filters[name]), minimum
        )
        for name in filters
    ]


def filter_by_strategy(result, strategy):
    return result.filter(pc.field("strategy") == strategy).drop_columns("strategy")


def get_min_recall(strategy):
    return 1 if strategy in ("exact", "pruned") else 0.9


@promise
def filtered_search_all_strategies(result, folder):
    return {
        name: approx_filtered_search(
            filter_by_strategy(result, name), folder, get_min_recall(name)
        )
        for name in STRATEGIES
    }


@promise
def filter_inside_indexes(result, folder):
    queries = Points.read(folder, *OTHER_PROBES)
    records = Points.read(folder, *OTHER_PERSONS)
    min_ages = {row["probe_id"]: row["min_age"] for row in read_rows(folder, "probes")}
    ages = {row["person_id"]: row["age"] for row in read_rows(folder, "persons")}
    ages, recalls = np.array([ages[key] for key in records.ids], float), defaultdict(
        list
    )
    filter_masks = {
        probe: ages >= np.array(min_ages[probe], float) for probe in queries.ids
    }
    assert result.num_rows == 3 * sum(mask.any() for mask in filter_masks.values())
    for strategy, probe, hit_ids, reported_recall, fallbacks in to_tuples(result):
        distances = records.distances(queries.matrix[queries.place[probe]])
        indices = [records.place[k] for k in hit_ids]
        top_distances = np.sort(distances[filter_masks[probe]])[:10]
        assert (
            filter_masks[probe][indices].all()
            and len(set(hit_ids)) == len(top_distances)
            and fallbacks == 0
        )
        recalls[strategy].append(
            np.mean(distances[indices] <= top_distances[-1] + 1e-7)
        )
        assert math.isclose(reported_recall, recalls[strategy][-1])
    return {
        strategy: assert_at_least(np.mean(values), 0.9)
        for strategy, values in recalls.items()
    }


@promise
def prune_neighbour_graph(result, folder):
    probes = Points.read(folder, *PASSAGE_PROBES)
    rows = read_rows(folder, "passages")
    metrics = {}
    for stage in ("built", "rewired"):
        stage_rows = [
            row
            for row in rows
            if stage == "built" or row["edition"] is None or row["edition"] >= 2022
        ]
        passages = Points(
            [(row["passage_id"], row["embedding"]) for row in stage_rows],
            128,
            cosine=True,
        )
        sim_matrix, adjacency = passages.matrix @ passages.matrix.T, defaultdict(list)
        for _, kind, source, target, similarity in to_tuples(
            result.filter(pc.field("stage") == stage)
        ):
            adjacency[kind, source].append((-similarity, target))
        hits = [
            (probe, target, rank, -cost)
            for probe in probes.ids
            for rank, (cost, target) in enumerate(
                sorted(adjacency.pop(("hit", probe), [])), 1
            )
        ]
        covered = [True]
        for source, source_sims in zip(passages.ids, sim_matrix):
            edges, source_idx = (
                adjacency.pop(("edge", source), []),
                passages.place[source],
            )
            targets = [passages.place[target] for _, target in edges]
            assert len(set(targets) - {source_idx}) == len(edges) <= 30
            assert np.allclose(
                [-cost for cost, _ in edges], source_sims[targets], rtol=0, atol=1e-9
            )
            min_endpoint_sims = np.minimum(
                source_sims[targets][:, None], sim_matrix[np.ix_(targets, targets)]
            )
            assert (min_endpoint_sims <= source_sims[targets] + 1e-6).all()
            nearest = [
                idx for idx in np.argsort(-source_sims)[:11] if idx != source_idx
            ][:10]
            covered += list(
                (
                    sim_matrix[np.ix_(targets, nearest)] >= source_sims[nearest] - 1e-6
                ).any(axis=0)
            )
        assert not adjacency
        metrics[stage] = assert_at_least(
            recall(hits, probes, passages, 10, True), 0.9
        ), assert_at_least(np.mean(covered), 0.9)
    return metrics


@promise
def build_box_tree(result, folder):
    probes = Points.read(folder, *PROBES)
    persons = Points.read(folder, *PERSONS)
    expected = {}
    radii = np.array(
        [persons.nearest(point, 10)[-1][1] for point in probes.matrix if persons.ids]
    )
    for node, box in box_tree(persons, 40).items():
        distances = np.linalg.norm(
            probes.matrix - probes.matrix.clip(box["low"], box["high"]), axis=1
        )
        box["person_ids"], box["needed_by"] = box.pop("ids"), int(
            np.sum(distances <= radii + 1e-9)
        )
        expected[node,] = box
    assert_same_by_key(result.to_pylist(), expected, "node")


@promise
def fetch_with_file_skipping(result, folder):
    lookups = [
        row for row in read_rows(folder, "id_lookups") if row["collection"] == "Person"
    ]
    sources = {
        "persons": (
            "person_id",
            "person_id",
            "name",
            {("Person", row["record_id"]) for row in lookups},
        ),
        "service_points": (
            "dump_no",
            "point_id",
            "payload",
            {
                (row["collection"], row["point_id"])
                for row in read_rows(folder, "point_writes")
            },
        ),
    }
    avg_false_positives = Counter()
    for table, (order_col, id_col, value_col, lookup_keys) in sources.items():
        rows = sorted(read_rows(folder, table), key=lambda row: row[order_col])
        entries_by_key = defaultdict(list)
        for i, row in enumerate(rows):
            key = row.get("collection", "Person"), str(row[id_col])
            entries_by_key[key].append((200 * i // len(rows), row[value_col]))
        result_rows = to_tuples(result.filter(pc.field("source_table") == table))
        assert sorted(row[1:3] for row in result_rows) == sorted(
            (name, str(k)) for name, k in lookup_keys if k is not None
        )
        for (
            _,
            collection,
            lookup_id,
            candidate_files,
            record_count,
            value,
        ) in result_rows:
            entries = entries_by_key[collection, lookup_id]
            assert candidate_files == sorted(
                {*candidate_files, *(file for file, _ in entries)}
            )
            assert (record_count, value) == (
                len(entries),
                entries[-1][1] if entries else None,
            )
            avg_false_positives[table] += (
                len(candidate_files) - len(dict(entries))
            ) / len(result_rows)
        assert avg_false_positives[table] <= 0.1
    return avg_false_positives


@promise
def stream_requests_from_indexes(result, folder):
    hit_lists = defaultdict(list)
    matches = defaultdict(list)
    in_top_k = defaultdict(list)
    for search_no, *hit in to_tuples(result.sort_by("rank")):
        hit_lists[search_no].append(hit)
    for search_no, *match in to_tuples(
        run_sql(folder, requests_sql.SCORED_MATCHES_IN_TIME)
    ):
        matches[search_no, *match[:3]].append(match[3:])
    for (search_no, sent_at, limit, cosine), history in matches.items():
        if search_no not in hit_lists:
            assert all(valid_from or valid_to for valid_from, valid_to, *_ in history)
            continue
        as_of_times, inserted, sources, ranks, scores = zip(*hit_lists.pop(search_no))
        (as_of,), sign = set(as_of_times), -1 if cosine else 1
        active = [
            match
            for match in history
            if (match[0] or as_of) <= as_of and not (match[1] and match[1] <= as_of)
        ]
        expected_scores = {
            (is_new, source): score for *_, is_new, source, score in active
        }
        top_scores = sorted(sign * score for score in expected_scores.values())[:limit]
        assert as_of >= sent_at and list(ranks) == list(range(1, len(top_scores) + 1))
        assert np.allclose(
            scores,
            [expected_scores.pop(key) for key in zip(inserted, sources)],
            rtol=1e-9,
            atol=1e-9,
        )
        assert (np.diff(scores) * sign >= 0).all()
        in_top_k[cosine] += [sign * score <= top_scores[-1] + 1e-9 for score in scores]
    assert not hit_lists
    return [assert_at_least(np.mean(flags), 0.9) for flags in in_top_k.values()], len(
        set(result["as_of"].to_pylist())
    )


@promise
def sync_indexes_with_collection(result, folder):
    rows = to_tuples(
        run_sql(
            folder,
            f"SELECT person_id, embedding, call_no FROM {shared_sql.PERSONS_AFTER_MIXED_WRITES}",
        )
    )
    probes = Points.read(folder, *PROBES)
    persons = Points([row[:2] for row in rows], 16)
    inserted_ids = {person for person, _, call_no in rows if call_no is not None}
    ground_truth = {
        probe: persons.nearest(point, 10)
        for probe, point in zip(probes.ids, probes.matrix)
    }
    closer_than_kth = {
        (probe, key)
        for probe, hits in ground_truth.items()
        for key, distance in hits
        if distance < hits[-1][1]
    }
    new_hits = {(probe, key) for probe, key in closer_than_kth if key in inserted_ids}
    recalls = {}
    for strategy in STRATEGIES:
        hits = to_tuples(filter_by_strategy(result, strategy))
        assert all(
            is_new == (person in inserted_ids) for _, person, _, _, is_new in hits
        )
        assert len(new_hits & {hit[:2] for hit in hits}) >= 0.8 * len(new_hits)
        recalls[strategy] = assert_at_least(
            recall([hit[:4] for hit in hits], probes, persons, 10),
            get_min_recall(strategy),
        )
    return recalls


@promise
def retrain_drifted_index(result, folder):
    rows = to_tuples(
        run_sql(
            folder,
            f"SELECT person_id, embedding, call_no FROM {shared_sql.PERSONS_AFTER_MIXED_WRITES}",
        )
    )
    drift = sum(call_no is not None for _, _, call_no in rows) / max(1, len(rows))
    assert all(hit[4:] == (drift, drift > 0.05) for hit in to_tuples(result))
    probes = Points.read(folder, *PROBES)
    persons = Points([row[:2] for row in rows], 16)
    return assert_at_least(
        recall([hit[:4] for hit in to_tuples(result)], probes, persons, 10),
        get_min_recall("cells"),
    )


@promise
def serve_requests_from_indexes(result, folder):
    exact_sql = f"""SELECT search_no, dim, list(score ORDER BY rank) FROM ({requests_sql.ANSWER_SEARCH_REQUESTS})
        JOIN (SELECT DISTINCT search_no, len(query_vector) AS dim FROM search_requests) USING (search_no)
        WHERE score IS NOT NULL GROUP BY ALL"""
    requests = {row["search_no"]: row for row in read_rows(folder, "search_requests")}
    points_by_dim = {
        field[2]: Points.read(folder, *field)
        for field in (PERSONS, OTHER_PERSONS, PASSAGES)
    }
    matches = dict(to_tuples(run_sql(folder, requests_sql.MATCHING_IDS)))
    hit_lists = defaultdict(list)
    in_top_k = defaultdict(list)
    for search_no, record_id, rank, score in to_tuples(result.sort_by("rank")):
        hit_lists[search_no].append((rank, record_id, score))
    for search_no, dim, true_scores in to_tuples(run_sql(folder, exact_sql)):
        ranks, ids, scores = zip(*hit_lists.pop(search_no))
        records, sign = points_by_dim[dim], -1 if points_by_dim[dim].cosine else 1
        (query,) = Points(
            [(0, requests[search_no]["query_vector"])], dim, records.cosine
        ).matrix
        distances = records.distances(query)[[records.place[key] for key in ids]]
        assert list(ranks) == list(range(1, len(true_scores) + 1))
        assert len(set(ids) & set(matches[search_no])) == len(ids)
        assert np.allclose(
            scores,
            1 - distances**2 / 2 if records.cosine else distances,
            rtol=1e-9,
            atol=1e-9,
        )
        assert (
            sort_keys := [(sign * score, key) for score, key in zip(scores, ids)]
        ) == sorted(sort_keys)
        in_top_k[dim] += [sign * (score - true_scores[-1]) <= 1e-9 for score in scores]
    assert not hit_lists
    return {
        dim: assert_at_least(np.mean(flags), 0.9) for dim, flags in in_top_k.items()
    }


@promise
def compact_collection(result, folder):
    next_id_sql = (
        f"(SELECT max(person_id) + 1 FROM {shared_sql.PERSON_LIFETIMES}) AS next_id"
    )
    expected_sql = f"SELECT {', '.join(PERSON.columns)}, {next_id_sql} FROM {shared_sql.PERSONS_AFTER_MIXED_WRITES}"
    assert_same_rows(result.drop_columns("data_file"), run_sql(folder, expected_sql))
    rows_per_file = Counter(result["data_file"].to_pylist())
    assert all(
        file and 0.5 <= count * len(rows_per_file) / result.num_rows <= 2
        for file, count in rows_per_file.items()
    )


@promise
def stream_mixed_writes(result, folder):
    expected = run_sql(folder, streams_sql.CELLS_AFTER_MIXED_WRITES)
    assert_same_rows(
        result.drop_columns("person_id"), expected.drop_columns("person_id")
    )
    ((last_id,),) = to_tuples(run_sql(folder, f"SELECT {shared_sql.LAST_PERSON_ID}"))
    ids = to_tuples(result.select(["inserted", "source_no", "person_id"]))
    assert all(
        person > last_id if inserted else person == source_no
        for inserted, source_no, person in ids
    )
    assert len({person for *_, person in ids}) == len(ids)


@promise
def build_tree_forest(result, folder):
    points = Points.read(folder, *OTHER_PERSONS)
    leaves = np.full((len(points.ids), 10), None, object)
    points_by_leaf = defaultdict(set)
    leaves_by_point = defaultdict(set)
    for person, tree, leaf in to_tuples(result):
        leaves[points.place[person], tree] = leaf
        point = points.matrix[points.place[person]].tobytes()
        points_by_leaf[tree, leaf].add(point)
        leaves_by_point[tree, point].add(leaf)
    assert result.num_rows == leaves.size and all(
        leaf is not None for leaf in leaves.flat
    )
    assert all(len(members) <= 256 for members in points_by_leaf.values()) and all(
        len(leaf_ids) == 1 for leaf_ids in leaves_by_point.values()
    )
    colocated_count = 0
    for i, point in enumerate(points.matrix):
        similarities = points.matrix @ point
        similarities[i] = -2
        colocated_count += (
            leaves[similarities >= similarities.max() - 1e-12] == leaves[i]
        ).any()
    return assert_at_least(colocated_count / len(points.ids) if points.ids else 1, 0.8)


@promise
def train_cells(result, folder):
    points = Points.read(folder, *PERSONS)
    cells = result.sort_by("cell")
    assert cells["cell"].to_pylist() == list(
        range(min(64, len(np.unique(points.matrix, axis=0))))
    )
    if not points.ids:
        return None
    centroids = np.array(cells["centre"].to_pylist())
    distances = np.column_stack([points.distances(centroid) for centroid in centroids])
    gain = 0
    for cell, row in enumerate(cells.to_pylist()):
        members = distances.argmin(axis=1) == cell
        member_dists = distances[members, cell]
        assert same_value(
            [row["members"], row["radius"], row["squared_error"]],
            [len(member_dists), member_dists.max(), member_dists @ member_dists],
        )
        gain += len(member_dists) * np.sum(
            (points.matrix[members] - centroids[cell]).mean(axis=0) ** 2
        )
    assert gain <= 0.01 * sum(cells["squared_error"].to_pylist())
    return gain


@promise
def train_product_codes(result, folder):
    points = Points.read(folder, *PASSAGES)
    result = result.sort_by("passage_id")
    assert result["passage_id"].to_pylist() == points.ids
    return assert_code_quality(result, points.matrix) if points.ids else None


@promise
def train_rotated_codes(result, folder):
    points = Points.read(folder, *PASSAGES)
    result = result.sort_by("passage_id")
    assert result["passage_id"].to_pylist() == points.ids
    if points.ids:
        rotated = np.array(result["rotated"].to_pylist())
        assert np.allclose(
            rotated @ rotated.T, points.matrix @ points.matrix.T, rtol=0, atol=1e-9
        )
        error = assert_code_quality(result, rotated)[0]
        unrotated_error = np.sum(result["plain_error"])
        assert error < 1e-9 or error < unrotated_error
        return error, unrotated_error


@promise
def product_code_search(result, folder):
    probes = Points.read(folder, *PASSAGE_PROBES)
    passages = Points.read(folder, *PASSAGES)
    decoded_by_id = {}
    hit_lists = defaultdict(list)
    similarity_gaps = []
    for probe, rank, passage, estimate, vector in to_tuples(result.sort_by("rank")):
        assert (
            decoded_by_id.setdefault(passage, vector) == vector
            and rank == len(hit_lists[probe]) + 1
        )
        hit_lists[probe].append((estimate, passage))
    assert set(hit_lists) == set(probes.ids if passages.ids else [])
    if not hit_lists:
        return None
    decoded = np.array(list(decoded_by_id.values()))
    originals = passages.matrix[[passages.place[key] for key in decoded_by_id]]
    for subvectors, codewords in zip(np.hsplit(originals, 16), np.hsplit(decoded, 16)):
        distances = np.column_stack(
            [
                np.linalg.norm(subvectors - codeword, axis=1)
                for codeword in np.unique(codewords, axis=0)
            ]
        )
        assert distances.shape[1] <= 256 and np.allclose(
            np.linalg.norm(subvectors - codewords, axis=1), distances.min(axis=1)
        )
    for probe, point in zip(probes.ids, probes.matrix):
        estimates, cosines = (
            dict(zip(decoded_by_id, np.sum((decoded - point) ** 2, axis=1))),
            passages.matrix @ point,
        )
        hit_estimates, hit_ids = zip(*hit_lists[probe])
        assert hit_lists[probe] == sorted(hit_lists[probe]) and len(
            set(hit_ids)
        ) == min(10, len(passages.ids))
        assert np.allclose(hit_estimates, [estimates[key] for key in hit_ids])
        assert np.allclose(hit_estimates, sorted(estimates.values())[:10])
        similarity_gaps.append(
            np.sort(cosines)[-10:].mean()
            - cosines[[passages.place[key] for key in hit_ids]].mean()
        )
    assert np.mean(similarity_gaps) <= 0.03
    return np.mean(similarity_gaps)


def assert_code_quality(result, matrix):
    codes = np.array(result["codes"].to_pylist())
    decoded = np.array(result["restored"].to_pylist())
    errors = np.sum((decoded - matrix) ** 2, axis=1)
    assert np.allclose(result["squared_error"], errors)
    assert codes.shape[1] == 16 and 0 <= codes.min() <= codes.max() < 256
    gain = 0
    for subspace_codes, subvectors, codewords in zip(
        codes.T, np.hsplit(matrix, 16), np.hsplit(decoded, 16)
    ):
        used_codes, first_idx, inverse = np.unique(
            subspace_codes, return_index=True, return_inverse=True
        )
        assert (
            len(used_codes) == min(256, len(np.unique(subvectors, axis=0)))
            and (codewords == codewords[first_idx][inverse]).all()
        )
        distances = np.column_stack(
            [
                np.linalg.norm(subvectors - codeword, axis=1)
                for codeword in codewords[first_idx]
            ]
        )
        assert (
            np.linalg.norm(subvectors - codewords, axis=1)
            <= distances.min(axis=1) + 1e-6
        ).all()
        gain += sum(
            np.sum((subvectors - codewords)[subspace_codes == code].sum(axis=0) ** 2)
            / np.sum(subspace_codes == code)
            for code in used_codes
        )
    total_sum_squares = np.sum((matrix - matrix.mean(axis=0)) ** 2)
    assert errors.sum() < 1e-9 or (
        errors.sum() <= 0.4 * total_sum_squares and gain <= 0.02 * errors.sum()
    )
    return errors.sum(), total_sum_squares, gain


@promise
def reduce_dimensions(result, folder):
    points = Points.read(folder, *PASSAGES)
    result = result.sort_by("passage_id")
    assert result["passage_id"].to_pylist() == points.ids
    if points.ids:
        centred = points.matrix - points.matrix.mean(axis=0)
        reduced = np.array(result["reduced"].to_pylist())
        variances = np.linalg.eigvalsh(centred.T @ centred)[::-1][:16]
        assert np.allclose(
            reduced.T @ reduced, np.diag(variances), atol=1e-7
        ) and np.allclose(reduced.mean(axis=0), 0)
        assert np.allclose(result["kept_norm"], np.linalg.norm(reduced, axis=1))
        assert np.allclose(result["centred_norm"], np.linalg.norm(centred, axis=1))


@promise
def compare_search_strategies(result, folder):
    queries = Points.read(folder, *PROBES)
    records = Points.read(folder, *PERSONS)
    ground_truth = {
        probe: records.nearest(point, 10)
        for probe, point in zip(queries.ids, queries.matrix)
        if records.ids
    }
    recalls = defaultdict(list)
    for strategy, probe, hit_ids, kth_distance, reported_recall in to_tuples(result):
        expected = ground_truth[probe]
        distances = records.distances(queries.matrix[queries.place[probe]])[
            [records.place[key] for key in hit_ids]
        ]
        assert len(set(hit_ids)) == len(expected) and list(
            zip(distances, hit_ids)
        ) == sorted(zip(distances, hit_ids))
        assert same_value(
            [kth_distance, reported_recall],
            [expected[-1][1], np.mean(distances <= expected[-1][1])],
        )
        assert strategy not in ("exact", "pruned") or hit_ids == [
            key for key, _ in expected
        ]
        recalls[strategy].append(reported_recall)
    assert [
        len(recalls[name]) for name in ("exact", "pruned", "cells", "forest", "graph")
    ] == [len(ground_truth)] * 5
    return {
        strategy: assert_at_least(np.mean(values), 0.9)
        for strategy, values in recalls.items()
        if values
    }


@promise
def choose_index_settings(result, folder):
    trials_by_field = defaultdict(list)
    for trial in result.to_pylist():
        trials_by_field[trial["collection"], trial["field"]].append(trial)
    search_pairs = (
        (PROBES, PERSONS),
        (OTHER_PROBES, OTHER_PERSONS),
        (PASSAGE_PROBES, PASSAGES),
    )
    assert len(trials_by_field) == sum(
        all(Points.read(folder, *source).ids for source in pair)
        for pair in search_pairs
    )
    for trials in trials_by_field.values():
        (chosen,) = [trial for trial in trials if trial["chosen"]]
        assert chosen["recall"] >= 0.9
        assert chosen["bytes_per_query"] == min(
            trial["bytes_per_query"] for trial in trials if trial["recall"] >= 0.9
        )
        assert [trial["recall"] for trial in trials if trial["kind"] == "flat"] == [1.0]
        assert all(
            trial["build_seconds"] > 0 and trial["index_bytes"] > 0 for trial in trials
        )


def get_fields_by_insert_no(folder, inserts_sql, **extra_fields):
    rows = run_sql(folder, f"SELECT * EXCLUDE (sent_at) FROM {inserts_sql}").to_pylist()
    return {(row.pop("insert_no"),): row | extra_fields for row in rows}


@promise
def insert_with_uuids(result, folder):
    assert_unique_uuids(result["record_id"])
    accepted = get_fields_by_insert_no(folder, shared_sql.VALID_INSERTS)
    assert_same_by_key(
        result.drop_columns("record_id").to_pylist(), accepted, "insert_no"
    )


@promise
def stream_insert_records(result, folder):
    accepted = get_fields_by_insert_no(
        folder, shared_sql.VALID_INSERTS, status="inserted"
    )
    expected = (
        get_fields_by_insert_no(folder, shared_sql.INSERTS, status="rejected")
        | accepted
    )
    assert_same_by_key(
        result.drop_columns("person_id").to_pylist(), expected, "insert_no"
    )
    ((last_id,),) = to_tuples(run_sql(folder, f"SELECT {shared_sql.LAST_PERSON_ID}"))
    assigned_ids = {
        (row["insert_no"],): row["person_id"]
        for row in result.to_pylist()
        if row["person_id"] is not None
    }
    assert assigned_ids.keys() == accepted.keys()
    assert sorted(assigned_ids.values()) == list(
        range(last_id + 1, last_id + 1 + len(accepted))
    )


def filter_exportable_rows(folder, declaration, rows=None):
    rows = read_rows(folder, COLLECTION_TABLES[declaration]) if rows is None else rows
    vector_fields = declaration.vectors
    return [
        row
        for row in rows
        if all(
            row[f.name] is None or is_usable(row[f.name], f.dim) for f in vector_fields
        )
    ]


def get_named_vectors(row, declaration):
    return [
        {"name": name, "elements": row[name]}
        for name in names(declaration.vectors)
        if row[name] is not None
    ]


def payload(row, declaration):
    values = {name: row[name] for name in names(declaration.scalars)}
    return {
        name: None if isinstance(v, float) and not math.isfinite(v) else v
        for name, v in values.items()
    }


def parse_payloads(result):
    assert_unique_uuids(result["point_id"])
    rows = result.drop_columns("point_id").to_pylist()
    return [
        row | {"payload": json.loads(row["payload"], parse_constant=str)}
        for row in rows
    ]


@promise
def export_named_vector_points(result, folder):
    expected = {
        (row["person_id"],): {
            "vectors": get_named_vectors(row, PERSON),
            "payload": payload(row, PERSON),
        }
        for row in filter_exportable_rows(folder, PERSON)
    }
    assert_same_by_key(parse_payloads(result), expected, "person_id")


@promise
def replicate_changes_to_service(result, folder):
    before = {row["person_id"]: row for row in filter_exportable_rows(folder, PERSON)}
    rows = run_sql(
        folder,
        f"SELECT {', '.join(PERSON.columns)} FROM {shared_sql.PERSONS_AFTER_MIXED_WRITES}",
    )
    after = {
        row["person_id"]: row
        for row in filter_exportable_rows(folder, PERSON, rows.to_pylist())
    }
    upserts = [(1, row) for row in before.values()] + [
        (2, after[key]) for key in after.keys() - before.keys()
    ]
    points = {
        (run, row["person_id"]): (get_named_vectors(row, PERSON), payload(row, PERSON))
        for run, row in upserts
    }
    actual_upserts = result.filter(pc.field("action") == "upsert").drop_columns(
        "action"
    )
    expected = {
        key: dict(zip(("vectors", "payload"), point)) for key, point in points.items()
    }
    assert_same_by_key(parse_payloads(actual_upserts), expected, "run", "person_id")
    point_ids = dict(to_tuples(actual_upserts.select(["person_id", "point_id"])))
    deletes = [
        (2, key, "delete", point_ids[key], None, None)
        for key in sorted(before.keys() - after.keys())
    ]
    assert sorted(to_tuples(result.filter(pc.field("action") != "upsert"))) == deletes


@promise
def export_single_vector_rows(result, folder):
    expected = {
        ("passage", row["passage_id"]): {
            "vector_values": row["embedding"],
            "payload": payload(row, PASSAGE),
        }
        for row in filter_exportable_rows(folder, PASSAGE)
        if row["embedding"] is not None
    }
    assert_same_by_key(parse_payloads(result), expected, "index_name", "record_id")


@promise
def export_typed_objects(result, folder):
    def to_typed_property(field, value):
        if field.kind == "str":
            return {
                "name": field.name,
                "data_type": "text",
                "text_value": value,
                "number_value": None,
            }
        return {
            "name": field.name,
            "data_type": "number",
            "text_value": None,
            "number_value": value,
        }

    expected = {
        (declaration.name, row[declaration.id_column]): {
            "properties": [
                to_typed_property(field, row[field.name])
                for field in declaration.scalars
            ],
            "vectors": get_named_vectors(row, declaration),
        }
        for declaration in COLLECTION_TABLES
        for row in filter_exportable_rows(folder, declaration)
    }
    assert_unique_uuids(result["object_id"])
    assert_same_by_key(
        result.drop_columns("object_id").to_pylist(),
        expected,
        "collection",
        "record_id",
    )

"""Near-duplicate detection using MinHash LSH with tensored banding, verified on the full shingle sets.

1. Documents with identical shingle sets are collapsed into one *node*.
2. An LSH table key is a pair of half keys and can only collide if both halves do. The smaller set of half keys is
   counted first, and table keys are built only from shared ones. Nodes with the same table key form a *bucket*.
3. Each node is compared with its *pivot*, the most central node in any of its buckets. This connects a cluster of
   near-duplicates with one comparison per member.
4. If a bucket still spans several components, the remaining pairs are resolved exactly: pruned by a bound where
   possible, otherwise compared in fixed-size tiles that emit only the edges that merge components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from vecspark.llm.batches import limit_batch_bytes, lengths_to_offsets, iter_text_chunks
from vecspark.llm.components import connected_components
from vecspark.llm.documents import (
    ROW_FIELD,
    mark_group_representatives,
    select_keyed_texts,
)
from vecspark.llm.minhash import TensoredBanding, shingle_sets
from vecspark.llm.set_links import (
    explode_buckets,
    links_to_pivots,
    links_within_buckets,
)
from vecspark.plans.groups import GroupedTable
from vecspark.plans.scratch import ScratchDir, scratch
from vecspark.plans.shared import CheckpointedFrame

_TIE_BITS = 16


def mark_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    set_sizes: bool = True,
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with shingle Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace after lowercasing A-Z; a text shorter than ``shingle_words`` yields one
    shingle. Every edge is verified on the full sets of 64-bit shingle hashes. The false negative probability is at
    most ``miss_rate`` for a pair at the threshold, and far lower for more similar pairs. Bucket sizes are not capped.

    Adds ``n_shingles``, ``component_id`` (the smallest id in the component), ``group_size`` and ``kept``, which is
    true for exactly one row per component. ``set_sizes=False`` omits ``n_shingles``, so nothing needs to be joined
    to documents that have no duplicates.

    Null, empty and blank texts have no shingles or edges. Texts are never truncated. Null ids sort last. Duplicate
    rows, including those with no words, form one component with one row kept. Empty input returns an empty result.
    Existing output columns are overwritten.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1 or shingle_words < 1:
        raise ValueError(
            "Expected a threshold in (0, 1], a miss rate in (0, 1) and shingles of at least one word"
        )
    limit_batch_bytes(docs.sparkSession)
    texts = select_keyed_texts(docs)
    with scratch(docs.sparkSession) as space:
        signatures = space.write(
            _compute_signatures(
                texts, TensoredBanding.tuned(threshold, miss_rate), shingle_words
            )
        )
        node_aggs = (
            count("*").alias("members"),
            F.min("row").alias("row"),
            first("halves").alias("halves"),
        )
        distinct = (
            signatures.filter("n_shingles > 0")
            .groupBy("digest", col("n_shingles").alias("size"))
            .agg(*node_aggs)
        )
        nodes = space.write(
            distinct.sortWithinPartitions("digest").withColumn(
                "node", monotonically_increasing_id()
            )
        )

        colliding_nodes = _filter_by_shared_half_keys(space, nodes)
        candidates = space.table(
            colliding_nodes.join(_select_pivots(space, colliding_nodes), "node")
        )
        candidate_sets = space.write(
            _candidate_shingle_sets(texts, candidates, shingle_words)
        )
        components = _find_similarity_components(
            space, candidate_sets, Fraction(str(threshold))
        )

        labelled = nodes.join(components.for_join(), "node", "left")
        labelled = labelled.select(
            "digest", "members", coalesce("component", "node").alias("component")
        )
        rows = GroupedTable.written(space, labelled, "digest").join(
            signatures.drop("halves"), "row", how="left"
        )
        group_key = struct(
            "component", when(col("n_shingles") == 0, col("row")).alias("alone")
        ).alias("group")
        grouped = rows.groupBy("row", "n_shingles", group_key).agg(
            count("*").alias("repeats")
        )
        return mark_group_representatives(
            space,
            docs,
            grouped if set_sizes else grouped.drop("n_shingles"),
            "component_id",
        )


def _to_list_array(rows: list[np.ndarray] | np.ndarray) -> pa.ListArray:
    offsets = lengths_to_offsets(np.array([len(row) for row in rows])).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def _compute_signatures(
    texts: DataFrame, banding: TensoredBanding, shingle_words: int
) -> DataFrame:
    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = shingle_sets(chunk["text"], shingle_words)
            digests = pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            )
            sizes = pa.array(map(len, sets), pa.int64())
            half_keys = _to_list_array(banding.half_keys(sets))
            yield pa.record_batch(
                {
                    "row": chunk["row"],
                    "digest": digests,
                    "n_shingles": sizes,
                    "halves": half_keys,
                }
            )

    return texts.mapInArrow(
        minhash_batches,
        f"{ROW_FIELD}, digest binary, n_shingles long, halves array<long>",
    )


def _candidate_shingle_sets(
    texts: DataFrame, candidates: CheckpointedFrame, shingle_words: int
) -> DataFrame:
    """Recompute shingle sets for the candidates only, to avoid storing them for the whole corpus."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles = _to_list_array(shingle_sets(chunk["text"], shingle_words))
            yield chunk.drop_columns("text").append_column("shingles", shingles)

    candidate_texts = (
        texts.join(candidates.for_join(), "row").dropDuplicates(["row"]).drop("row")
    )
    schema = (
        candidate_texts.drop("text")
        .withColumn("shingles", lit(None).cast("array<long>"))
        .schema
    )
    return candidate_texts.mapInArrow(shingle_batches, schema)


def _filter_by_shared_half_keys(space: ScratchDir, nodes: DataFrame) -> DataFrame:
    """Keep nodes with at least two shared half keys, restrict ``halves`` to those keys, and add ``centrality``."""
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared_keys = GroupedTable.of(
        space, half_keys, "half", having=col("members") > 1
    ).join(half_keys, "node")
    # The original text of a cluster shares the most half keys with the members derived from it.
    centrality = shiftleft(F.sum("members"), _TIE_BITS) + pmod(
        xxhash64("node"), lit(1 << _TIE_BITS)
    )
    sorted_keys = sort_array(collect_list("half")).alias("halves")
    colliding_nodes = (
        shared_keys.groupBy("node")
        .agg(sorted_keys, centrality.alias("centrality"))
        .filter(size("halves") > 1)
    )
    return space.write(
        colliding_nodes.join(nodes.select("node", "row", "size"), "node")
    )


def _select_pivots(space: ScratchDir, colliding_nodes: DataFrame) -> DataFrame:
    """Select a ``pivot`` for each ``node`` that shares a bucket with another. A node may be its own pivot."""
    entries = explode_buckets(colliding_nodes)
    pivot_aggs = max_by("node", "centrality").alias("pivot"), F.max("centrality").alias(
        "pull"
    )
    bucket_pivots = GroupedTable.of(
        space, entries, "bucket", *pivot_aggs, having=col("members") > 1
    ).join(entries, "node")
    return bucket_pivots.groupBy("node").agg(max_by("pivot", "pull").alias("pivot"))


def _find_similarity_components(
    space: ScratchDir, candidate_sets: DataFrame, threshold: Fraction
) -> CheckpointedFrame:
    components = connected_components(
        space, links_to_pivots(space, candidate_sets, threshold)
    )
    extra_edges = links_within_buckets(space, candidate_sets, components, threshold)
    return (
        components
        if extra_edges is None
        else connected_components(space, components.frame.union(extra_edges))
    )

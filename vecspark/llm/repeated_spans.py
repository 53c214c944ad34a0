"""Find and remove repeated passages using a distributed suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Suffixes are bucketed by their window's anchor so that equal
windows are co-located, and are shuffled as segments that each hold many windows. Anchors are counted first because a
segment that is alone in its bucket has nothing to be compared with. The texts are then shuffled once, to join them
with the list of segments to extract. Each bucket is ordered by deep-shallow sorting, and a window is a duplicate if it
has the same rank as another. Equality is checked on the bytes; hashes are only used for bucketing.

A passage shared by many documents would skew one bucket. In skewed buckets, identical segments are deduplicated by an
aggregation, and the distinct ones are re-bucketed by progressively longer anchors, up to the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    inline_outer,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    try_validate_utf8,
    zip_with,
)

from vecspark.llm.anchors import AnchorSelector, Segments
from vecspark.llm.batches import (
    to_byte_buffer,
    limit_batch_bytes,
    lengths_to_offsets,
    ranges,
    run_offsets,
    iter_slices_by_size,
    iter_text_chunks,
)
from vecspark.llm.documents import (
    ROW_FIELD,
    WORD_PATTERN,
    join_annotations,
    bind_once,
    row_key,
    text_or_empty,
)
from vecspark.llm.suffix_sort import suffix_ranks
from vecspark.plans.groups import GroupedTable
from vecspark.plans.scratch import ScratchDir, scratch
from vecspark.plans.shared import CheckpointedFrame, checkpoint_with_metrics, union_all

# Buckets with more segments than this are deduplicated and re-bucketed.
MAX_BUCKET_SEGMENTS = 1000

# Approximate number of segment bytes that a task sorts per batch. Buckets are never split across batches.
_SORT_BYTES = 1 << 20

_PLACE_FIELD = f"place struct<{ROW_FIELD.replace(' ', ': ', 1)}, start: long>"


def flag_repeated_passages(
    docs: DataFrame, word_threshold: int = 50, floor_bytes: int = 200
) -> DataFrame:
    """Flag documents that contain a repeated span of more than ``word_threshold`` words.

    Adds ``repeats`` (the spans that ``mark_repeated_spans`` finds for ``floor_bytes``), ``repeated`` (whether any span
    exceeds the threshold) and ``repeated_share`` (the fraction of the text's bytes in such spans, or 0). The default
    ``floor_bytes`` is the length of fifty three-letter words. Edge cases and column name collisions are handled as in
    ``mark_repeated_spans``.
    """

    def exceeds_threshold(text: Column) -> Column:
        return (
            regexp_count(make_valid_utf8(text.cast("string")), lit(WORD_PATTERN))
            > word_threshold
        )

    def count_passage_bytes(data: Column) -> Column:
        passages = F.filter(
            transform("repeats", lambda span: _span_bytes(span, data)),
            exceeds_threshold,
        )
        return aggregate(
            passages, lit(0), lambda total, passage: total + length(passage)
        )

    ratio = try_divide(
        bind_once(text_or_empty().cast("binary"), count_passage_bytes),
        octet_length(text_or_empty()),
    )
    flagged = join_annotations(
        docs, _find_spans(docs, floor_bytes, "repeats"), repeats=array()
    )
    flagged = flagged.withColumn("repeated_share", coalesce(ratio, lit(0.0)))
    return flagged.withColumn("repeated", col("repeated_share") > 0)


def mark_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, within: str | None = None
) -> DataFrame:
    """Find every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Texts are read as UTF-8. Matches may be in the same document and may overlap, but never cross document boundaries.
    All occurrences are marked, including the first, based on the original input. ``within`` optionally names a column
    of spans computed with a lower ``min_bytes``. Those spans contain all longer repeats, so the search is restricted
    to them without changing the result.

    Adds ``spans`` (sorted maximal byte ranges, ``start`` inclusive and ``end`` exclusive), ``kept_bytes`` (all bytes
    outside the spans) and ``kept_text`` (the same as text, dropping characters split by a span boundary).

    Null, empty and short texts have no spans, and long texts are not truncated. Null IDs are treated as ordinary
    values, and duplicate rows match each other. Empty input returns an empty result. Existing columns with the output
    names are overwritten.
    """
    spans = _find_spans(docs, min_bytes, "spans", within)
    gaps = bind_once(text_or_empty().cast("binary"), _text_between_spans)
    output_cols = {
        "kept_bytes": concat_ws("", gaps).cast("binary"),
        "kept_text": concat_ws("", transform(gaps, _trim_partial_utf8)),
    }
    return join_annotations(docs, spans, spans=array()).withColumns(output_cols)


def _find_spans(
    docs: DataFrame, min_bytes: int, name: str, within: str | None = None
) -> CheckpointedFrame:
    """Return each ``row`` that has repeated spans, with the array of spans in column ``name``."""
    if min_bytes < 1:
        raise ValueError(f"A repeat needs at least one byte, got {min_bytes}")
    limit_batch_bytes(docs.sparkSession)
    data = text_or_empty().cast("binary")
    fragments = docs.select(_place(row_key(), lit(0)), data.alias("text"))
    if within:
        slices = bind_once(
            data,
            lambda text: transform(
                within, lambda span: struct(span.start, _span_bytes(span, text))
            ),
        )
        fragments = docs.select(row_key().alias("row"), slices.alias("cuts"))
        fragments = fragments.select(
            "row", inline_outer("cuts").alias("start", "text")
        ).dropna(subset="start")
        fragments = fragments.select(_place(col("row"), col("start")), "text")
    with scratch(docs.sparkSession) as space:
        repeated_ranges = _find_repeated_ranges(
            space, space.write(fragments) if within else fragments, min_bytes
        )
        return checkpoint_with_metrics(
            _merge_overlapping_ranges(repeated_ranges).toDF("row", name)
        )


def _span_bytes(span: Column, data: Column) -> Column:
    return substring(data, span["start"] + 1, span["end"] - span["start"])


def _text_between_spans(data: Column) -> Column:
    starts = concat(array(lit(0)), col("spans.end"))
    ends = concat(col("spans.start"), array(length(data)))
    return zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )


def _trim_partial_utf8(piece: Column) -> Column:
    return coalesce(
        try_validate_utf8(piece), btrim(make_valid_utf8(piece), lit("\ufffd"))
    )


def _place(row: Column, start: Column) -> Column:
    return struct(row.alias("row"), start.cast("long").alias("start")).alias("place")


def _find_repeated_ranges(
    space: ScratchDir, fragments: DataFrame, min_bytes: int
) -> DataFrame:
    """Return possibly overlapping ranges (``row``, ``start``, ``end``) that cover exactly the repeated windows."""
    to_sort, duplicate_ranges = [], []
    for anchor_bytes in sorted(
        {min_bytes // 3 + 1, min_bytes - min_bytes // 10, min_bytes}
    ):
        segments = _segments_with_repeated_anchors(
            space, fragments, min_bytes, anchor_bytes
        )
        to_sort.append(segments.frame.filter(~col("crowded")))
        if not segments.metrics["crowded"]:
            break
        skewed = segments.frame.filter("crowded")
        distinct = GroupedTable.of(
            space,
            skewed,
            "text",
            *[F.min(name).alias(f"_{name}") for name in ("place", "key")],
        )
        duplicates = distinct.join(skewed, "place").filter(col("members") > 1)
        duplicate_ranges.append(
            duplicates.select(
                "place.*", (col("place.start") + length("text")).alias("end")
            )
        )
        fragments = distinct.table.frame.select(
            col("_place").alias("place"), col("_key").alias("key"), "text"
        )
    else:
        to_sort.append(fragments.withColumn("periodic", lit(True)))

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_duplicate_windows(batch, min_bytes)
            for batch in _rebatch_by_bucket(batches)
        )

    by_bucket = (
        union_all(to_sort).select("key", "place", "periodic", "text").repartition("key")
    )
    matches = by_bucket.sortWithinPartitions("key").mapInArrow(
        sort_buckets, f"{ROW_FIELD}, start long, end long"
    )
    return union_all([matches, *duplicate_ranges])


def _segments_with_repeated_anchors(
    space: ScratchDir, fragments: DataFrame, min_bytes: int, anchor_bytes: int
) -> CheckpointedFrame:
    """Return the segments of ``fragments`` whose anchor occurs more than once, with their bytes in ``text``."""

    def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selector = AnchorSelector(min_bytes, anchor_bytes)
        for chunk in iter_text_chunks(batches):
            if segment_batches := list(
                selector.segments(*to_byte_buffer(chunk["text"]))
            ):
                columns = dict(
                    zip(Segments._fields, map(np.concatenate, zip(*segment_batches)))
                )
                yield pa.record_batch(
                    {"place": chunk["place"].take(columns.pop("text"))} | columns
                )

    fragments = fragments.select("place", "text")
    schema = f"{_PLACE_FIELD}, start long, windows long, key long, periodic boolean"
    segment_index = space.write(fragments.mapInArrow(find_segments, schema))
    buckets = segment_index.groupBy("key").agg(
        count("*").alias("members"), F.max("periodic").alias("periodic")
    )
    buckets = GroupedTable.written(
        space,
        buckets.filter((col("members") > 1) | col("periodic")).drop("periodic"),
        "key",
    )
    segment = struct(
        "start",
        "windows",
        "key",
        "periodic",
        (col("members") > MAX_BUCKET_SEGMENTS).alias("crowded"),
    )
    candidates = (
        buckets.join(segment_index, "place", "start")
        .groupBy("place")
        .agg(collect_set(segment).alias("cuts"))
    )
    # The candidates grow with the corpus, so never broadcast them. The sort-merge join reuses their partitioning.
    segments = fragments.join(candidates.hint("merge"), "place").select(
        "place", "text", inline("cuts")
    )
    text = substring("text", col("start") + 1, col("windows") + min_bytes - 1).alias(
        "text"
    )
    location = _place(col("place.row"), col("place.start") + col("start"))
    return space.table(
        segments.select("key", location, "periodic", "crowded", text),
        crowded=count_if("crowded"),
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments that are sorted by key so that no bucket is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bucket_starts = run_offsets(batch["key"].to_numpy())[:-1]
        for bucket_slice in iter_slices_by_size(
            to_byte_buffer(batch["text"])[1][bucket_starts], _SORT_BYTES
        ):
            yield batch[
                bucket_starts[bucket_slice.start] : bucket_starts[bucket_slice.stop]
            ]
        pending = [batch[start:] for start in bucket_starts[-1:]]
    yield from pending


def _find_duplicate_windows(segments: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return ranges of windows repeated within their bucket. Identical segments are sorted once, weighted by count."""
    encoded = segments["text"].dictionary_encode()
    codes, (data, offsets) = encoded.indices.to_numpy(), to_byte_buffer(
        encoded.dictionary
    )
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    buckets = np.unique(segments["key"].to_numpy()[first_indices], return_inverse=True)[
        1
    ]
    n_windows = np.diff(offsets) - min_bytes + 1
    # If a bucket has only one distinct segment, its windows are all different unless the segment is periodic.
    needs_sort = (np.bincount(buckets)[buckets] > 1) | segments["periodic"].to_numpy(
        False
    )[first_indices]
    segment_ids = np.repeat(np.arange(len(n_windows)), n_windows * needs_sort)
    starts = ranges(offsets[:-1], n_windows * needs_sort)
    ranks = suffix_ranks(data, starts, buckets[segment_ids], min_bytes)
    is_duplicate = np.bincount(ranks, counts[segment_ids])[ranks] > 1

    bounds = run_offsets(segment_ids, is_duplicate)
    first = bounds[:-1][is_duplicate[bounds[:-1]]]
    last = bounds[1:][is_duplicate[bounds[:-1]]] - 1
    full_duplicates = np.flatnonzero(~needs_sort & (counts > 1))
    range_segments = np.concatenate([segment_ids[first], full_duplicates])
    begin = (
        np.concatenate([starts[first], offsets[full_duplicates]])
        - offsets[range_segments]
    )
    end = (
        np.concatenate([starts[last] + min_bytes, offsets[full_duplicates + 1]])
        - offsets[range_segments]
    )

    occurrences = np.argsort(codes)[
        ranges(lengths_to_offsets(counts)[range_segments], counts[range_segments])
    ]
    row, base_offsets = segments["place"].take(occurrences).flatten()
    begin, end = (
        base_offsets.to_numpy() + np.repeat(endpoint, counts[range_segments])
        for endpoint in (begin, end)
    )
    return pa.record_batch({"row": row, "start": begin, "end": end})


def _merge_overlapping_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each document."""
    doc_window = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges_df.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    numbered = flagged.withColumn("run", count_if("opens").over(doc_window))
    merged = numbered.groupBy("row", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("row").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )

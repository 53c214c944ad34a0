"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A short item inside a long document has a very low Jaccard similarity to it, so no single signature length suits all
pairs. As in LSH Ensemble (Zhu et al. 2016), the shingle sets are partitioned by size, in powers of two, and the
search is tuned for each partition:

* A document's partition determines the number of bins in its one-permutation MinHash signature. This gives a lower
  bound, independent of document length, on the probability that a shingle is the minimum of its bin.
* An item's partition determines the required number of bins per shingle, and how many bin minima must match its
  probes. Bins are nested, so each signature is computed once and each partition reads it at the resolution it needs.

An item's *probes* are its low-frequency shingles, plus enough of the next rarest to guarantee that every document
containing the item has at least one. This keeps boilerplate shared by a whole benchmark from generating candidate
pairs. Items are partitioned by the number of probes that such a document is guaranteed to contain.

Candidate pairs are verified by computing exact shingle containment. Texts are not shuffled during the search, and
only DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    log2,
    lower,
    map_from_arrays,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from vecspark.llm.documents import (
    join_annotations,
    select_keyed_texts,
    bind_once,
    text_or_empty,
)
from vecspark.plans.groups import GroupedTable
from vecspark.plans.scratch import ScratchDir, scratch
from vecspark.plans.shared import CheckpointedFrame, checkpoint_with_metrics
from vecspark.plans.skew import broadcast_or_salted_join

_WORD = r"[\p{L}\p{N}\p{M}]+"

# A shingle that occurs in at most this many items is always used as a probe.
_FEW_ITEMS = 8

# Size, in 64-bit words, of the Bloom filter used when the benchmark is too large to broadcast.
_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class BinningScheme:
    """MinHash binning parameters. A document with up to ``2 ** p`` shingles gets ``2 ** (p + extra_bits)`` bins."""

    threshold: float
    miss_rate: float
    extra_bits: int

    @classmethod
    def tuned(cls, threshold: float, miss_rate: float, partition: int) -> BinningScheme:
        """Return the scheme with the shortest signatures that meets ``miss_rate`` for items in ``partition``."""
        schemes = (
            cls(threshold, miss_rate, extra_bits) for extra_bits in range(-8, 64)
        )
        return next(scheme for scheme in schemes if scheme.hits_needed(partition) > 0)

    def hits_needed(self, partition: int) -> int:
        """Return the highest hit threshold that meets ``miss_rate`` for items of ``2 ** partition`` or more shingles."""
        num_shared = max(1, math.floor(self.threshold * 2**partition))
        load_factor = 2.0**-self.extra_bits
        hit_prob = -math.expm1(-load_factor) / load_factor
        tail_prob = 0.0
        for hits in range(num_shared if hit_prob < 1 else 0):
            log_binom = (
                math.lgamma(num_shared + 1)
                - math.lgamma(hits + 1)
                - math.lgamma(num_shared - hits + 1)
            )
            tail_prob += math.exp(
                log_binom
                + hits * math.log(hit_prob)
                + (num_shared - hits) * math.log1p(-hit_prob)
            )
            if tail_prob > self.miss_rate:
                return hits
        return num_shared

    def signature(self, hashes: Column) -> Column:
        """Return the minimum of ``hashes`` in each bin. The leading bits of a hash determine its bin."""

        def bin_minima(sorted_hashes: Column, shift: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda value, i: _is_bin_minimum(
                    value.bitwiseXOR(get(sorted_hashes, i - 1)), shift
                ),
            )

        def compute_signature(sorted_hashes: Column) -> Column:
            return bind_once(
                _bin_shift(size(sorted_hashes), lit(self.extra_bits)),
                lambda shift: bin_minima(sorted_hashes, shift),
            )

        return bind_once(sort_array(hashes), compute_signature)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each match, as defined by ``flag_contaminated``."""
    with scratch(docs.sparkSession) as space:
        pairs = _find_containment_pairs(
            space, docs, benchmark, threshold, shingle_words, miss_rate
        )
        return checkpoint_with_metrics(
            pairs.select("row.doc_id", "item.item_id", "containment")
        ).frame


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Flag documents that contain at least a ``threshold`` fraction of a benchmark item's distinct shingles.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased runs of letters and digits, so
    matching ignores case, spacing and punctuation. There are no false positives, and a true match is missed with
    probability at most ``miss_rate``.

    Adds ``contaminated``, ``n_items`` (number of matched items), and the ``item_id`` and ``containment`` of the best
    match (null and 0 if there is none; ties go to the smallest id).

    An item shorter than one shingle must match in full. Null and empty texts, in items or documents, never match.
    Duplicate items count once, null ids are treated as ordinary values, and each row is evaluated on its own text.
    An empty benchmark flags nothing. Existing columns with the same names as the added ones are overwritten.
    """
    with scratch(docs.sparkSession) as space:
        pairs = _find_containment_pairs(
            space, docs, benchmark, threshold, shingle_words, miss_rate
        )
        item_id = col("item.item_id")
        annotations_df = pairs.groupBy("row").agg(
            lit(True).alias("contaminated"),
            F.count("*").alias("n_items"),
            min_by(
                item_id, struct(-col("containment"), item_id.isNull(), item_id)
            ).alias("item_id"),
            F.max("containment").alias("containment"),
        )
        return join_annotations(
            docs,
            checkpoint_with_metrics(annotations_df),
            contaminated=lit(False),
            n_items=lit(0),
            containment=lit(0.0),
        )


def _bin_shift(num_shingles: Column, extra_bits: Column) -> Column:
    """Return the right shift that maps a hash to its bin in a document with ``num_shingles`` shingles."""
    partition = ceil(log2(greatest(num_shingles, lit(1))))
    return (64 - least(greatest(partition + extra_bits, lit(1)), lit(64))).cast("int")


def _is_bin_minimum(xor_with_prev: Column, shift: Column) -> Column:
    """Check whether a hash is its bin's minimum, given its XOR with the previous sorted hash (null for the first)."""
    return coalesce(
        call_function("shiftrightunsigned", xor_with_prev, shift) != 0, lit(True)
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _map_shingles(
    words: Column, widths: Sequence[int | Column], name: Callable[[Column], Column]
) -> Column:
    """Apply the function ``name`` to every word shingle of each width in ``widths``."""

    def shingles_of_width(tokens: Column, width: int | Column) -> Column:
        count = size(tokens) - width + 1
        starts = when(count > 0, sequence(lit(1), count)).otherwise(array())
        return transform(starts, lambda start: name(F.slice(tokens, start, width)))

    return bind_once(
        words,
        lambda tokens: concat(*[shingles_of_width(tokens, width) for width in widths]),
    )


def _distinct_text_shingles(words: Column, widths: Sequence[int | Column]) -> Column:
    return array_distinct(
        _map_shingles(words, widths, lambda shingle: concat_ws(" ", shingle))
    )


def _build_item_shingles(
    space: ScratchDir, benchmark: DataFrame, shingle_words: int, threshold: float
) -> CheckpointedFrame:
    """Build one row per item and distinct shingle. ``lack`` is the number of shingles a match may be missing."""
    item = struct("item_id", xxhash64(text_or_empty()).alias("text_hash"))
    min_ratio = Fraction(str(threshold))
    items = benchmark.select(
        item.alias("item"), _tokenize(text_or_empty()).alias("words")
    ).distinct()
    items = items.withColumn("width", least(size("words"), lit(shingle_words))).filter(
        col("width") > 0
    )
    shingle_sets = items.withColumn(
        "shingles", _distinct_text_shingles(col("words"), [col("width")])
    )
    max_missing = expr(
        f"size(shingles) * {min_ratio.denominator - min_ratio.numerator}BD div {min_ratio.denominator}BD"
    )
    shingle_sets = shingle_sets.withColumns(
        {"item_size": size("shingles"), "lack": max_missing}
    )
    rows = shingle_sets.select(
        "item", "item_size", "width", "lack", explode_outer("shingles").alias("shingle")
    )
    return space.table(rows, widths=collect_set("width"))


def _build_probes(space: ScratchDir, items: DataFrame) -> CheckpointedFrame:
    """Select each item's probe shingles and return their ``item``, size ``partition`` and ``hash``."""
    with_counts = GroupedTable.of(space, items, "shingle").join(items, "item")
    item_window = Window.partitionBy("item")
    ranked = with_counts.withColumn(
        "rarity", row_number().over(item_window.orderBy("members", "shingle"))
    )
    selected = ranked.filter(
        (col("members") <= _FEW_ITEMS) | (col("rarity") <= col("lack") + 1)
    )
    partition = length(F.bin(F.count("*").over(item_window) - col("lack"))) - 1
    probes = selected.select(
        "item", partition, xxhash64(_hash_words(split("shingle", " ")))
    )
    return space.table(
        probes.toDF("item", "partition", "hash"), partitions=collect_set("partition")
    )


def _apply_bloom_filter(
    space: ScratchDir, rows: DataFrame, probes: DataFrame
) -> DataFrame:
    """Prefilter ``rows`` on ``hash`` with a Bloom filter built from ``probes`` to reduce shuffle volume."""
    word_index = pmod("hash", lit(_FILTER_WORDS)).alias("word")
    bit_mask = expr(
        "shiftleft(1L, int(shiftright(hash, 20) & 63)) | shiftleft(1L, int(shiftright(hash, 26) & 63))"
    )
    bloom_filter = space.write(
        probes.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    )
    joined = rows.select("*", word_index).join(broadcast(bloom_filter), "word")
    return joined.filter(col("bits").bitwiseAND(bit_mask) == bit_mask).select(
        rows.columns
    )


def _candidate_pairs(
    space: ScratchDir, texts: DataFrame, items: CheckpointedFrame, miss_rate: float
) -> CheckpointedFrame:
    """Return (``row``, ``item``) pairs with enough probe hits at the signature resolution of the item's partition."""
    probes = _build_probes(space, items.frame)
    partitions = sorted(probes.metrics["partitions"]) or [0]
    schemes = {
        partition: BinningScheme.tuned(1.0, miss_rate, partition)
        for partition in partitions
    }

    def lookup_by_partition(values: Sequence[int]) -> Column:
        return map_from_arrays(lit(partitions), lit(values))[col("partition")]

    def build_signature_struct(hashes: Column) -> Column:
        return struct(
            size(hashes).alias("shingles"),
            schemes[partitions[0]].signature(hashes).alias("signature"),
        )

    hashes = _map_shingles(
        _hash_words(_tokenize(col("text"))), _shingle_widths(items), xxhash64
    )
    signatures = texts.select(
        "row", inline_outer(transform(array(hashes), build_signature_struct))
    )
    minima = signatures.select("*", posexplode("signature").alias("place", "hash"))
    minima = minima.selectExpr(
        "row", "shingles", "hash", "hash ^ get(signature, place - 1) AS difference"
    )
    if not probes.is_small:
        minima = space.write(_apply_bloom_filter(space, minima, probes.frame))
    shift = _bin_shift(
        col("shingles"),
        lookup_by_partition([scheme.extra_bits for scheme in schemes.values()]),
    )
    hits = broadcast_or_salted_join(minima, probes, ["hash"]).filter(
        _is_bin_minimum(col("difference"), shift)
    )
    min_hits = lookup_by_partition(
        [scheme.hits_needed(partition) for partition, scheme in schemes.items()]
    )
    hit_counts = hits.groupBy("row", "item", "partition").count()
    return space.table(
        hit_counts.filter(col("count") >= min_hits).select("row", "item")
    )


def _shingle_widths(items: CheckpointedFrame) -> list[int]:
    return sorted(items.metrics["widths"]) or [1]


def _find_containment_pairs(
    space: ScratchDir,
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    shingle_words: int,
    miss_rate: float,
) -> DataFrame:
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1 or shingle_words < 1:
        raise ValueError(
            "Expected a threshold in (0, 1], a miss rate in (0, 1) and shingles of at least one word"
        )
    items = _build_item_shingles(space, benchmark, shingle_words, threshold)
    texts = select_keyed_texts(docs)
    candidates = _candidate_pairs(space, texts, items, miss_rate)
    candidate_docs = texts.join(candidates.for_join(), "row", "left_semi")
    doc_shingles = candidate_docs.select(
        "row",
        explode(
            _distinct_text_shingles(_tokenize(col("text")), _shingle_widths(items))
        ).alias("shingle"),
    )
    if items.is_small:
        doc_shingles = doc_shingles.join(items.for_join(), "shingle", "left_semi")
    item_shingles = broadcast_or_salted_join(candidates.frame, items, ["item"])
    overlaps = (
        item_shingles.join(doc_shingles, ["row", "shingle"], "left_semi")
        .groupBy("row", "item", "item_size", "lack")
        .count()
    )
    return overlaps.filter("count + lack >= item_size").selectExpr(
        "row", "item", "count / item_size AS containment"
    )

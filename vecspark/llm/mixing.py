"""Resample data sources to target mixture weights using entropy balancing.

Among all sampling rates that meet each source's target word count, entropy balancing selects those with minimum
KL divergence from a uniform rate of 1 (Hainmueller 2012). They have the form

    rate = min(max_copies, exp(tilt[source] * size ** length_tilt))

where the tilts minimise a convex dual whose gradient is the expected word count minus the target. Each Newton
iteration computes that gradient and the dual's diagonal Hessian in one Spark aggregation. The tilts are stored in a
table, so the number of sources is unbounded. Only built-in DataFrame functions are used.

A document's copy count is computed from its own row and its source's tilt. This avoids joining a per-document table
to the texts: only the source table and a small set of rounding corrections are joined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    regexp_count,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from vecspark.llm.documents import (
    WORD_PATTERN,
    join_annotations,
    unique_column_name,
    text_or_empty,
)
from vecspark.plans.bounded import hash_fraction
from vecspark.plans.groups import GroupedTable
from vecspark.plans.ranking import add_row_numbers
from vecspark.plans.scratch import ScratchDir, scratch
from vecspark.plans.shared import checkpoint, checkpoint_with_metrics

# Approximate number of documents per source whose rounding may be flipped to get closer to the target.
MAX_ADJUSTABLE_DOCUMENTS = 256

_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _ExponentialTilt:
    max_copies: int
    length_tilt: float

    @property
    def feature(self) -> Column:
        return F.pow(greatest("size", lit(1)), self.length_tilt)

    @property
    def rate(self) -> Column:
        capped_rate = least(
            exp(col("tilt") * self.feature), lit(float(self.max_copies))
        )
        return when((col("size") > 0) & (col("target") > 0), capped_rate).otherwise(0.0)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources, _ = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place", after=-1
    )
    weights = array(*[lit(float(weight)) for weight in pattern])
    return sources.select(
        "source", weights[(col("place") % len(pattern)).cast("int")].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    length_tilt: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mixture.

    Allocates ``budget`` times the corpus word count across sources in proportion to ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_copies`` times its source's word count; the excess is redistributed
    by weight. A ``length_tilt`` of 1 weights documents equally in the entropy, so mostly long documents are repeated
    or dropped; 0 weights words equally, so all documents in a source get the same sampling rate.

    Adds ``size`` (word count), ``source_size``, ``target``, ``rate``, ``copies`` (the rate rounded up or down) and
    ``taken`` (``copies * size``). The result depends on the rows and the seed, not on row order or partitioning.

    Null is treated as a separate source. Null or empty texts, and sources without a positive, finite weight, get
    zero copies. Null and duplicate ids get no special handling; rows with the same id, text and source are all counted
    and get the same copy count. Empty input returns an empty result. Existing output columns are overwritten.
    """
    if budget < 0 or max_copies < 1 or not 0 <= length_tilt <= 1:
        raise ValueError(
            "Expected budget >= 0, max_copies >= 1 and length_tilt from 0 to 1"
        )
    tilt_model = _ExponentialTilt(max_copies, length_tilt)
    row_key = struct(
        col("doc_id"),
        xxhash64(text_or_empty(), _null_safe_source_key()).alias("content"),
    )
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_columns = (
        row_key.alias("row"),
        _null_safe_source_key().alias("source"),
        word_count.alias("size"),
    )
    with scratch(docs.sparkSession) as space:
        doc_sizes = space.write(docs.select(*doc_columns))
        histogram = space.write(
            doc_sizes.groupBy("source", "size").agg(count("*").alias("documents"))
        )
        sources = _targets(space, histogram, weights, budget, tilt_model)
        sources = _solve_dual(space, histogram, sources, tilt_model)
        source_table = GroupedTable.written(
            space, sources.withColumn("members", col("source_documents")), "source"
        )
        doc_rates = source_table.join(doc_sizes, "row").withColumn(
            "rate", tilt_model.rate
        )
        corrections = checkpoint_with_metrics(
            _select_rounding_corrections(_with_rounding_margins(doc_rates, seed))
        )
        source_table = GroupedTable(
            replace(source_table.table, frame=checkpoint(source_table.table.frame)),
            "source",
        )

    joined = source_table.join(
        docs.select(struct("*").alias("document"), *doc_columns), "row"
    )
    joined = join_annotations(
        joined.withColumn("rate", tilt_model.rate), corrections, col("row"), turn=lit(0)
    )
    joined = joined.withColumn(
        "copies", _stochastic_round(seed) + col("turn")
    ).withColumn("taken", expr("copies * size"))
    output_columns = ["size", "source_size", "target", "rate", "copies", "taken"]
    temp_column = unique_column_name(docs, "_mix")
    mixed = joined.select("document.*", struct(*output_columns).alias(temp_column))
    return mixed.withColumns(
        {name: col(temp_column)[name] for name in output_columns}
    ).drop(temp_column)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``copies`` times."""
    temp_column = unique_column_name(mixed, "_copy")
    return mixed.withColumn(
        temp_column, explode(array_repeat(lit(0), col("copies").cast("int")))
    ).drop(temp_column)


def _null_safe_source_key() -> Column:
    """Return ``source`` as a null-safe join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _targets(
    space: ScratchDir,
    histogram: DataFrame,
    weights: DataFrame,
    budget: float,
    tilt_model: _ExponentialTilt,
) -> DataFrame:
    """Compute source sizes and targets by water-filling: raise words per unit weight until no new source is capped."""
    word_count = col("size") * col("documents")
    source_stats = histogram.groupBy("source").agg(
        count("*").alias("members"),
        F.sum("documents").alias("source_documents"),
        F.sum(word_count).alias("source_size"),
        try_divide(F.sum(word_count * tilt_model.feature), F.sum(word_count)).alias(
            "mean_feature"
        ),
    )
    finite_weights = weights.filter(col("weight").cast("double") < math.inf)
    source_weights = finite_weights.groupBy(
        _null_safe_source_key().alias("source")
    ).agg(F.max("weight").cast("double").alias("weight"))
    weight = col("weight")
    cap = col("source_size") * float(tilt_model.max_copies)
    weighted = source_stats.join(source_weights, "source", "left").withColumn(
        "weight", greatest(weight, lit(0.0))
    )
    sources = space.table(weighted, words=F.sum("source_size"), weight=F.sum(weight))
    word_budget = budget * (sources.metrics["words"] or 0)
    words_per_weight = 0.0
    num_capped = 0
    capped_words = 0.0
    uncapped_weight = sources.metrics["weight"]
    while uncapped_weight:
        words_per_weight = max(
            words_per_weight, (word_budget - capped_words) / uncapped_weight
        )
        is_capped = weight * words_per_weight > cap
        prev_num_capped = num_capped
        num_capped, capped_words, uncapped_weight = sources.frame.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped:
            break
    return sources.frame.withColumn(
        "target", least(weight * words_per_weight, cap)
    ).drop("weight")


def _solve_dual(
    space: ScratchDir,
    histogram: DataFrame,
    sources: DataFrame,
    tilt_model: _ExponentialTilt,
) -> DataFrame:
    """Solve for each source's ``tilt`` with Newton's method, using bisection when a step leaves the root's bracket."""
    target = col("target")
    tilt = col("tilt")
    expected = col("expected")
    log_ratio = coalesce(log(try_divide(target, "source_size")), lit(0.0))
    is_capped = target >= col("source_size") * tilt_model.max_copies
    initial_values = {
        "tilt": when(is_capped, math.log(tilt_model.max_copies) + 1).otherwise(
            log_ratio / col("mean_feature")
        ),
        "low": least(log_ratio, lit(0.0)),
        "high": greatest(log_ratio, lit(0.0)),
    }
    state = GroupedTable.written(
        space, sources.withColumns(initial_values).drop("mean_feature"), "source"
    )

    expected_words = col("size") * col("documents") * tilt_model.rate
    curvature = when(
        tilt_model.rate < tilt_model.max_copies, expected_words * tilt_model.feature
    )
    converged = F.abs(expected - target) <= _TOLERANCE * greatest(target, lit(1.0))
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(expected - target, "hessian")
    next_tilt = when((newton_tilt > low) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )
    updates = {
        "tilt": when(converged, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
        "settled": converged,
    }
    state_columns = state.table.frame.columns
    while True:
        sums = state.join(histogram, "size").groupBy(state_columns)
        sums = sums.agg(
            F.sum(expected_words).alias("expected"), F.sum(curvature).alias("hessian")
        )
        next_state = sums.withColumns(updates).select(*state_columns, "settled")
        state = GroupedTable.written(
            space, next_state, "source", open=count_if(~col("settled"))
        )
        if not state.table.metrics["open"]:
            # Round for reproducibility: the last digits depend on Spark's summation order.
            return state.table.frame.withColumn("tilt", F.round(tilt, 9))


def _stochastic_round(seed: int) -> Column:
    """Round ``rate`` up with probability equal to its fractional part, otherwise down."""
    return floor("rate") + (hash_fraction(seed, "row") < col("rate") % 1).cast("long")


def _with_rounding_margins(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Compute ``copies``, ``turn`` (the delta that flips the rounding) and ``margin`` (null unless small) per row key."""
    fraction = col("rate") % 1
    draw = hash_fraction(seed, "row")
    rows = doc_rates.groupBy("row", "source", "source_documents", "target", "rate").agg(
        F.sum("size").alias("words")
    )
    is_adjustable = (fraction > 0) & (
        2 * F.abs(draw - fraction) * col("source_documents") < MAX_ADJUSTABLE_DOCUMENTS
    )
    rounding_columns = {
        "copies": _stochastic_round(seed),
        "turn": when(draw < fraction, -1).otherwise(1),
        "margin": when(is_adjustable, F.abs(draw - fraction)),
    }
    return rows.withColumns(rounding_columns)


def _select_rounding_corrections(rounded: DataFrame) -> DataFrame:
    """Greedily select rounding flips that bring each source closer to its target, smallest margin first."""
    candidate = struct(
        "margin",
        struct("row", "turn").alias("row"),
        (col("turn") * col("words")).alias("change"),
    )
    sources = rounded.groupBy("source", "target").agg(
        F.sum(col("copies") * col("words")).alias("taken"),
        sort_array(collect_list(when(col("margin").isNotNull(), candidate))).alias(
            "options"
        ),
    )

    def apply_if_closer(acc: Column, candidate: Column) -> Column:
        gap = acc["gap"] - candidate["change"]
        should_apply = (F.abs(gap) < F.abs(acc["gap"])) & ~array_contains(
            acc["rows"], candidate["row"]
        )
        updated = struct(
            gap.alias("gap"), array_append(acc["rows"], candidate["row"]).alias("rows")
        )
        return when(should_apply, updated).otherwise(acc)

    initial = struct(
        (col("target") - col("taken")).alias("gap"),
        F.slice("options.row", 1, 0).alias("rows"),
    )
    # Make two passes, since a skipped candidate may help after a later one overshoots the target.
    corrections = aggregate(concat("options", "options"), initial, apply_if_closer)[
        "rows"
    ]
    return sources.select(inline(corrections))

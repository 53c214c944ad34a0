"""Collocation mining: find the phrases in a corpus whose words are most strongly associated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    desc,
    explode,
    flatten,
    isnull,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
)

from vecspark.llm.phrase_counts import find_frequent_phrases
from vecspark.plans.ranking import top_n_per_group
from vecspark.plans.scratch import ScratchDir, scratch
from vecspark.plans.shared import checkpoint
from vecspark.plans.skew import join_many_to_one, broadcast_or_salted_join


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    top: int = 2000,
    subsumption_pct: int = 80,
    sample_share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang`` with 2 to ``max_words`` words and at least ``min_count`` occurrences.

    A-Z are lowercased. Words are split on spaces and tabs, and phrases never span a line break or any of ``.,;:!?``.
    All occurrences are counted, including overlapping ones. See ``rank_collocations`` for the output schema. The
    ``sample_share`` sample is only used to generate candidates: all counts are exact and cover the full corpus.

    A null ``lang`` is treated as ``und``. Null and empty texts contribute no words, and long texts are not truncated.
    Duplicate rows and rows with null IDs are counted normally. Empty input produces empty output. Other columns are
    ignored.
    """
    if min_count < 1 or max_words < 2 or not 0 < sample_share <= 1:
        raise ValueError(
            "Expected a count of at least 1, phrases of at least 2 words and a sample share in (0, 1]"
        )
    with scratch(docs.sparkSession) as scratch_dir:
        counts = find_frequent_phrases(
            scratch_dir, docs, min_count, max_words, sample_share, seed
        ).counts
        return checkpoint(rank_collocations(scratch_dir, counts, top, subsumption_pct))


def rank_collocations(
    scratch_dir: ScratchDir, counts: DataFrame, top: int, subsumption_pct: int
) -> DataFrame:
    """Rank frequent phrases, returning ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` is the phrase count and ``n`` is the language's total word count. ``score`` is the minimum Dice coefficient
    over the phrase's two-way splits, in millionths and rounded down. ``l`` and ``r`` are the counts of that split's
    left and right parts; ties go to the first split. A phrase is dropped if a longer phrase containing it accounts for
    at least ``subsumption_pct`` percent of its occurrences. Phrases are ranked by descending ``score``, then descending
    ``a``, then byte order.
    """
    candidates = counts.filter(col("phrase").contains(" ")).withColumn(
        "words", split("phrase", " ")
    )
    subphrases = candidates.select(
        "lang", explode(_subphrases()).alias("phrase"), "count"
    )
    enclosing_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("count").alias("around")
    )
    scored = _find_weakest_splits(candidates, counts).join(
        enclosing_counts.hint("merge"), ["lang", "phrase"], "left"
    )
    unsubsumed = scored.filter(
        isnull("around")
        | (100 * _to_decimal("around") < subsumption_pct * _to_decimal("a"))
    )
    top_phrases = top_n_per_group(
        unsubsumed, ["lang"], [desc("score"), desc("a"), "phrase"], top
    )
    word_totals = scratch_dir.table(
        counts.filter(col("phrase") == "").selectExpr("lang", "count AS n")
    )
    columns = "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    return broadcast_or_salted_join(top_phrases, word_totals, ["lang"]).select(*columns)


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Find the split of each phrase with the lowest Dice coefficient.

    A single join looks up the counts for both sides of every split. It is salted because common words cause skew.
    """
    size, split_pos = F.size("words"), col("cut")
    splits = candidates.withColumn("cut", explode(sequence(lit(1), size - 1)))
    sides = posexplode(
        array(
            _slice_phrase(lit(1), split_pos),
            _slice_phrase(split_pos + 1, size - split_pos),
        )
    ).alias("side", "part")
    parts = splits.select("lang", "phrase", col("count").alias("a"), "cut", sides)
    part_counts = join_many_to_one(
        parts,
        counts.withColumnRenamed("phrase", "part").hint("merge"),
        ["lang", "part"],
    )
    count_exprs = [
        F.max(when(col("side") == side, col("count"))).alias(name)
        for side, name in enumerate("lr")
    ]
    split_counts = (
        part_counts.repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(*count_exprs)
    )
    score = call_function(
        "div", 2_000_000 * _to_decimal("a"), _to_decimal("l") + _to_decimal("r")
    ).alias("score")
    weakest = split_counts.groupBy("lang", "phrase", "a").agg(
        F.min(struct(score, "cut", "l", "r")).alias("weakest")
    )
    return weakest.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"
    )


def _subphrases() -> Column:
    """Return all proper, contiguous subphrases of ``words`` with at least two words."""
    size = F.size("words")

    def build_ngrams(length: Column) -> Column:
        return transform(
            sequence(lit(1), size - length + 1),
            lambda start: _slice_phrase(start, length),
        )

    return when(size > 2, flatten(transform(sequence(lit(2), size - 1), build_ngrams)))


def _slice_phrase(start: Column, length: Column) -> Column:
    return concat_ws(" ", F.slice("words", start, length))


def _to_decimal(count_col: str) -> Column:
    """Cast a count column to decimal so that products remain exact beyond 64 bits."""
    return col(count_col).cast("decimal(20, 0)")

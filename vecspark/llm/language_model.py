"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman 1998) for scoring documents.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Given an n-gram's count ``a``
(its continuation count below the highest order) and a discount ``D`` for counts of 1, 2 and 3+,

    P(w | context) = (a(context w) - D + discounted mass of the context * P(w | shorter context)) / a(context *)

The recursion ends in a uniform distribution over the vocabulary plus one unknown word. Each text is left-padded.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vecspark.llm.batches import limit_batch_bytes
from vecspark.llm.documents import text_or_empty
from vecspark.llm.hash_arrays import Lookup, ChunkState, map_with_lookups
from vecspark.llm.ngram_counts import ModelLayout, count_ngrams, count_words
from vecspark.plans.scratch import scratch
from vecspark.sources import files

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def estimate_discounts(counts_of_counts: list[int]) -> list[float]:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4.

    Falls back to half the count when a tiny corpus gives no estimate between 0 and the count.
    """
    n1, n2 = counts_of_counts[:2]
    discounts = [0.0]
    for count, (n_current, n_next) in enumerate(
        zip(counts_of_counts, counts_of_counts[1:]), 1
    ):
        estimate = (
            count - (count + 1) * n1 / (n1 + 2 * n2) * n_next / n_current
            if n1 and n_current
            else 0
        )
        discounts.append(estimate if 0 < estimate < count else count / 2)
    return discounts


@dataclass(frozen=True)
class LanguageModel:
    """A persisted model. ``root`` holds the empty context's statistics, like the last four values of an n-gram row.

    ``order_bytes`` is the table size for each order. If it is missing, the total model size is used as an upper bound.
    """

    layout: ModelLayout
    discounts: list[list[float]]
    root: list[int]
    bytes: int
    order_bytes: list[int] | None = None

    @classmethod
    def train(cls, docs: DataFrame, folder: str, order: int = 3) -> LanguageModel:
        """Count all n-grams in the full texts and write the model to a new ``folder`` accessible to every executor.

        A null or empty text contributes only an end token. IDs are not used, and rows are not deduplicated. With empty
        input, the model contains only the unknown word, with probability 1. Other columns are ignored.
        """
        spark = docs.sparkSession
        if order < 1:
            raise ValueError(f"The order must be at least 1, got {order}")
        if files.exists(spark, folder):
            raise FileExistsError(f"{folder} exists already")
        with scratch(spark) as scratch_space:
            layout = count_words(
                scratch_space,
                _select_texts(docs),
                files.qualify_path(spark, folder),
                order,
            )
            summaries = count_ngrams(scratch_space, _select_texts(docs), layout)
        n1, n2 = summaries[0].with_count[:2]
        root = [summaries[0].total, n1, n2, summaries[0].distinct - n1 - n2]
        order_bytes = [summary.bytes for summary in summaries]
        discounts = [estimate_discounts(summary.with_count) for summary in summaries]
        model = cls(
            layout,
            discounts,
            root,
            layout.vocabulary_bytes + sum(order_bytes),
            order_bytes,
        )
        files.write_json_atomic(spark, f"{folder}/model.json", asdict(model))
        return model

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> LanguageModel:
        metadata = files.read_json(spark, f"{folder}/model.json")
        return cls(
            **metadata
            | {
                "layout": ModelLayout(
                    **metadata["layout"] | {"folder": files.qualify_path(spark, folder)}
                )
            }
        )

    def score(self, docs: DataFrame, base_smoothing: float = 0.1) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per input row.

        ``score`` is the text's log10 probability. ``base_score`` is its log10 probability under a unigram model with
        ``base_smoothing`` added to each count, a baseline for measuring how much the context contributes.

        Null and empty texts are scored as a single end token, and long texts are not truncated. Null IDs and duplicate
        rows are scored like any other row. Empty input gives an empty result. Other columns are ignored.
        """
        layout = self.layout

        def score_chunk(state: ChunkState) -> pa.RecordBatch:
            is_token = state["codes"] != 0
            counts = state["words"][:, 1]
            base_scores = np.log10(
                (counts + base_smoothing)
                / (layout.tokens + base_smoothing * (layout.words + 1))
            )
            terms = {
                "n_tokens": np.ones(len(is_token), np.int64),
                "n_known": np.sign(counts)[state["codes"]],
                "base_score": base_scores[state["codes"]],
                "score": np.log10(self._probabilities(state)),
            }
            sums = {
                name: np.add.reduceat(term * is_token, state["borders"][:-1])
                for name, term in terms.items()
            }
            return pa.record_batch({"doc_id": state["doc_id"]} | sums)

        lookup_stages = [
            [layout.word_lookup],
            [self._lookup(order) for order in range(1, layout.order + 1)],
        ]
        scored_df = map_with_lookups(
            _select_texts(docs),
            layout.tokenize,
            lookup_stages,
            score_chunk,
            _SCORES_SCHEMA,
        )
        return scored_df.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def _lookup(self, order: int) -> Lookup:
        """Build the lookup for one order. Unigrams are looked up per word code, longer n-grams per token position."""
        layout = self.layout

        def locate_ngrams(state: ChunkState) -> tuple[np.ndarray, np.ndarray]:
            return layout.locate(
                layout.grams(state, order) if order > 1 else [layout.word_ids(state)]
            )

        table_bytes = self.order_bytes[order - 1] if self.order_bytes else self.bytes
        return Lookup(f"{order}-grams", layout.table(order), table_bytes, locate_ngrams)

    def _probabilities(self, state: ChunkState) -> np.ndarray:
        probability = np.full(len(state["words"]), 1 / (self.layout.words + 1))
        context_stats = np.array([self.root])
        for order, discounts in enumerate(map(np.array, self.discounts), 1):
            rows = state[f"{order}-grams"]
            discounted_counts = rows[:, 0] - discounts.take(rows[:, 0], mode="clip")
            # A position's context is the (n-1)-gram that ends at the previous position.
            total = np.roll(context_stats[:, 0], 1)
            backoff_mass = np.roll(
                sum(context_stats[:, n] * discounts[n] for n in (1, 2, 3)), 1
            )
            np.divide(
                discounted_counts + backoff_mass * probability,
                total,
                out=probability,
                where=total > 0,
            )
            context_stats = rows[:, 1:]
            if order == 1:
                probability, context_stats = probability[
                    state["codes"]
                ], context_stats.take(state["codes"], axis=0)
        return probability


def _select_texts(docs: DataFrame) -> DataFrame:
    limit_batch_bytes(docs.sparkSession)
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))

"""Score documents for toxicity with a classifier chain trained on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    struct,
    xxhash64,
)

from vecspark.llm.batches import (
    limit_batch_bytes,
    lengths_to_offsets,
    iter_text_chunks,
    iter_text_slices,
)
from vecspark.llm.chain import NUM_DENSE_FEATURES, ClassifierChain, extract_features
from vecspark.llm.documents import text_or_empty
from vecspark.llm.linear import Examples
from vecspark.plans.bounded import hash_fraction
from vecspark.plans.scratch import scratch


@dataclass(frozen=True)
class ToxicityModel:
    categories: list[str]
    chain: ClassifierChain

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_rows: int = 30_000,
        max_sample_words: int = 10_000_000,
        num_folds: int = 4,
    ) -> ToxicityModel:
        """Fit the chain in the order of ``categories``, which are columns of ``labels`` containing 1, 0 or null.

        Sampling is hash-based: it takes at most ``max_rows`` labelled ids, then as many of their distinct texts as fit
        in ``max_sample_words``, counting distinct words per text. Training runs in a single task. The vocabulary is
        limited to the sample, so model size does not depend on corpus size.

        A null label excludes its row for that category only. Labels with null or unknown ids are ignored. Texts are
        deduplicated so that none appears in two folds, and conflicting labels resolve to 1. A category with no
        positive examples, as with empty input, is never predicted.
        """
        if not categories or num_folds < 2:
            raise ValueError("A chain needs at least one category and two folds")
        limit_batch_bytes(docs.sparkSession)
        label_cols = [f"label_{i}" for i in range(len(categories))]
        max_labels = [
            F.max(col(name).cast("boolean")).alias(name) for name in label_cols
        ]
        valid_labels = labels.select(col("doc_id").cast("long"), *categories).toDF(
            "doc_id", *label_cols
        )
        valid_labels = valid_labels.dropna(subset="doc_id").dropna(
            how="all", subset=label_cols
        )
        sample_key = hash_fraction(0, "doc_id")
        candidates = (
            valid_labels.filter(sample_key * valid_labels.count() < 2 * max_rows)
            .groupBy("doc_id")
            .agg(*max_labels)
        )
        sampled_labels = broadcast(candidates.orderBy(sample_key).limit(max_rows))
        texts = (
            docs.select("doc_id", text_or_empty().alias("text"))
            .join(sampled_labels, "doc_id")
            .groupBy("text")
            .agg(*max_labels)
        )
        label_array = array(*[col(name).cast("double") for name in label_cols]).alias(
            "labels"
        )
        features = texts.select(
            xxhash64("text").alias("ticket"), label_array, "text"
        ).mapInArrow(
            _extract_sample_features,
            "ticket long, labels array<double>, dense array<double>, words array<long>",
        )

        def fit(batches: Iterable[pa.RecordBatch]) -> ClassifierChain:
            text_hashes, label_matrix, examples = _read_sample(
                batches, len(categories), max_sample_words
            )
            return ClassifierChain.fit(examples, label_matrix, text_hashes % num_folds)

        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch({"chain": [cloudpickle.dumps(fit(batches))]})

        sample = features.repartition(1).sortWithinPartitions("ticket")
        with scratch(docs.sparkSession):
            model_rows = sample.mapInArrow(fit_partition, "chain binary").collect()
        # Spark starts no task for an empty sample, so fit on the driver in that case.
        return cls(
            list(categories),
            cloudpickle.loads(model_rows[0]["chain"]) if model_rows else fit([]),
        )

    def flag(
        self, docs: DataFrame, rejected_for: Sequence[str] | None = None
    ) -> DataFrame:
        """Add per-category ``probabilities``, ``toxicity`` (their maximum over ``rejected_for``) and ``toxic``.

        A document is ``toxic`` if any category in ``rejected_for`` (all by default) exceeds its threshold. Texts are
        not truncated, and no shuffle is needed.

        Null texts, empty texts and texts with no words get probabilities of 0. Only ``text`` is read, so null ids and
        duplicate rows are scored normally. Empty input gives an empty result. Existing columns with the output names
        are overwritten.
        """
        limit_batch_bytes(docs.sparkSession)
        chain = self.chain
        num_categories = len(self.categories)

        @arrow_udf("array<double>")
        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                scores = np.zeros((len(texts), num_categories))
                for chunk in iter_text_slices(texts):
                    features = extract_features(texts[chunk])
                    scores[chunk] = chain.probabilities(features) * (
                        features.dense[:, :1] > 0
                    )
                yield _matrix_to_list_array(scores)

        # Mark the UDF nondeterministic, or Spark would inline it into a filter on its result and score each text twice.
        scored = docs.withColumn(
            "probabilities", predict_probabilities.asNondeterministic()(text_or_empty())
        )
        category_indices = [
            self.categories.index(name) for name in rejected_for or self.categories
        ]
        scores = col("probabilities")
        return scored.withColumns(
            {
                "toxicity": array_max(array(*[scores[i] for i in category_indices])),
                "toxic": array_max(
                    array(*[scores[i] > chain.thresholds[i] for i in category_indices])
                ),
                "probabilities": struct(
                    *[scores[i].alias(name) for i, name in enumerate(self.categories)]
                ),
            }
        )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _extract_sample_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        features = extract_features(chunk["text"])
        offsets = lengths_to_offsets(
            np.bincount(features.rows, minlength=chunk.num_rows)
        ).astype(np.int32)
        words = pa.ListArray.from_arrays(offsets, features.words)
        yield chunk.set_column(
            2, "dense", _matrix_to_list_array(features.dense)
        ).append_column("words", words)


def _read_sample(
    batches: Iterable[pa.RecordBatch], num_categories: int, max_words: int
) -> tuple:
    """Return the text hashes, labels and examples of the leading rows, up to a total of ``max_words`` words."""
    empty_ints = np.zeros(0, np.int64)
    empty_floats = np.zeros(0)
    chunks = [(empty_ints, empty_ints, empty_floats, empty_floats, empty_ints)]
    remaining_words = max_words
    for batch in batches:
        word_counts = batch["words"].value_lengths().to_numpy()
        num_rows = int(
            np.searchsorted(np.cumsum(word_counts), remaining_words, "right")
        )
        flattened = (
            batch[name][:num_rows].flatten().to_numpy(False)
            for name in ("labels", "dense", "words")
        )
        chunks += (
            [
                (
                    batch["ticket"][:num_rows].to_numpy(),
                    word_counts[:num_rows],
                    *flattened,
                )
            ]
            if num_rows
            else []
        )
        remaining_words -= int(word_counts.sum())
    text_hashes, word_counts, labels, dense, words = map(np.concatenate, zip(*chunks))
    rows = np.repeat(np.arange(len(word_counts), dtype=np.int32), word_counts)
    return (
        text_hashes,
        labels.reshape(-1, num_categories),
        Examples(rows, words, dense.reshape(-1, NUM_DENSE_FEATURES)),
    )

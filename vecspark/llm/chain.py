"""A classifier chain (Read et al. 2011) of linear models over bag-of-words features."""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vecspark.llm.batches import (
    TokenizedTexts,
    to_byte_buffer,
    from_byte_buffer,
    hash_strings,
    run_offsets,
)
from vecspark.llm.linear import Examples, LinearModel

NUM_DENSE_FEATURES = 3

_PUNCTUATION_AS_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * 32), np.uint8
)


def extract_features(texts: pa.Array) -> Examples:
    """Extract 64-bit hashes of each text's distinct words, plus length, type-token and punctuation ratio features."""
    data, offsets = to_byte_buffer(texts)
    cleaned = _PUNCTUATION_AS_SPACE[data]
    words = TokenizedTexts.of(from_byte_buffer(cleaned, offsets))
    hashes = hash_strings(
        pc.utf8_lower(
            pc.replace_substring_regex(words.distinct, r"[\pP\pS\pC\pZ]+", "")
        )
    )
    pairs = np.sort(
        np.repeat(np.arange(len(texts)), words.per_text) << 32 | words.codes
    )
    pairs = pairs[run_offsets(pairs)[:-1]]
    punct_counts = np.diff(np.searchsorted(np.flatnonzero(cleaned != data), offsets))
    unique_ratio = np.bincount(pairs >> 32, minlength=len(texts)) / np.maximum(
        words.per_text, 1
    )
    dense = np.column_stack(
        [
            np.log1p(words.per_text),
            unique_ratio,
            np.sqrt(punct_counts / np.maximum(np.diff(offsets), 1)),
        ]
    )
    return Examples(pairs >> 32, hashes.view(np.int64)[pairs & 0xFFFFFFFF], dense)


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, each using the text features and the predicted probabilities of earlier categories.

    ``vocabulary`` holds the hashes of the words used by any model. A category is predicted when its probability
    exceeds its entry in ``thresholds``, and ``held_out_f1`` is the out-of-fold F1 score at that threshold.
    """

    vocabulary: np.ndarray
    models: list[LinearModel]
    thresholds: list[float]
    held_out_f1: list[float]

    def probabilities(self, features: Examples) -> np.ndarray:
        """Predict probabilities, with one row per example and one column per category."""
        word_ids = (
            pc.index_in(features.words, pa.array(self.vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        examples = Examples(
            features.rows[word_ids >= 0], word_ids[word_ids >= 0], features.dense
        )
        for model in self.models:
            examples = _append_dense_feature(examples, model.probabilities(examples))
        return examples.dense[:, NUM_DENSE_FEATURES:]

    @classmethod
    def fit(
        cls, features: Examples, labels: np.ndarray, folds: np.ndarray
    ) -> ClassifierChain:
        """Fit the chain. ``labels`` has one column per category (NaN if missing); ``folds`` holds each example's fold.

        Later models are trained on the out-of-fold probabilities of earlier ones. These match the error level seen
        at inference time, whereas in-sample probabilities would be overly optimistic.
        """
        encoded = pa.array(features.words).dictionary_encode()
        examples = replace(features, words=encoded.indices.to_numpy())
        vocabulary = encoded.dictionary.to_numpy()
        models, threshold_results = [], []
        for targets in labels.T:
            oof_probabilities = np.zeros(len(targets))
            for is_held_out in (folds == fold for fold in np.unique(folds)):
                model = LinearModel.fit(
                    examples, np.where(is_held_out, np.nan, targets), len(vocabulary)
                )
                oof_probabilities[is_held_out] = model.probabilities(examples)[
                    is_held_out
                ]
            models.append(LinearModel.fit(examples, targets, len(vocabulary)))
            threshold_results.append(_select_threshold(oof_probabilities, targets))
            examples = _append_dense_feature(examples, oof_probabilities)
        used_word_ids = np.flatnonzero(
            np.any([model.word_weights for model in models], axis=0)
        )
        pruned_models = [
            replace(model, word_weights=model.word_weights[used_word_ids])
            for model in models
        ]
        return cls(
            vocabulary[used_word_ids],
            pruned_models,
            *map(list, zip(*threshold_results)),
        )


def _append_dense_feature(examples: Examples, feature: np.ndarray) -> Examples:
    return replace(examples, dense=np.column_stack([examples.dense, feature]))


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Return the threshold with the fewest misclassifications and its F1 score. Ties go to the one nearest 0.5."""
    if not (labels == 1).any():
        return 1.0, 0.0
    thresholds = np.array(sorted(range(1, 20), key=lambda step: abs(step - 10))) / 20
    true_pos, false_pos = (
        (probabilities[labels == label, None] > thresholds).sum(axis=0)
        for label in (1, 0)
    )
    best = np.argmax(true_pos - false_pos)
    return float(thresholds[best]), float(
        2 * true_pos[best] / (true_pos[best] + false_pos[best] + (labels == 1).sum())
    )

"""Count tokens with a fast path for pre-tokens that encode to a single token.

A vocabulary string does not always encode to one token, because the merge rules may never produce it. Each vocabulary
string is therefore encoded once up front, and added to a lookup set if it yields a single token. Tasks count
pre-tokens in that set as 1 and apply the merges only to the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from vecspark.llm.batches import lengths_to_offsets, iter_text_slices
from vecspark.llm.documents import text_or_empty
from vecspark.llm.tokenizer import (
    ENCODE_BYTES,
    CachedTokenizer,
    load_tokenizer,
    broadcast_tokenizer,
)


def find_single_token_strings(tokenizer: CachedTokenizer) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token when they occur as a pre-token."""
    candidates = sorted(set(tokenizer.model.vocabulary_strings()))
    single_tokens = [
        text
        for text, ids in zip(candidates, tokenizer.model.encode(candidates))
        if len(ids) == 1
    ]
    return pa.array(single_tokens, pa.string())


def count_tokens_fast(
    tokenizer: CachedTokenizer, single_tokens: pa.Array, texts: pa.Array
) -> np.ndarray:
    pretokens, offsets = tokenizer.pretokens(texts)
    needs_merges = pc.invert(pc.is_in(pretokens.dictionary, single_tokens))
    counts = np.ones(len(needs_merges), np.int32)
    counts[needs_merges.to_numpy(False)] = tokenizer.merge(
        pretokens.dictionary.filter(needs_merges)
    ).value_lengths()
    return np.diff(lengths_to_offsets(counts[pretokens.indices.to_numpy()])[offsets])


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, without adding BOS, EOS or padding tokens.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a Hugging Face tokenizers ``.json`` file, and is only needed on
    the driver. Counts match the library's, including for special tokens inside a text. No shuffle is required.

    Null and empty texts have 0 tokens, and long texts are not truncated. Only ``text`` is read, so rows with null IDs
    and duplicate rows are counted like any other. Empty input returns an empty result. An existing ``n_tokens``
    column is overwritten.
    """
    spark = docs.sparkSession
    single_tokens = spark.sparkContext.broadcast(
        find_single_token_strings(load_tokenizer(tokenizer_file))
    )
    get_tokenizer = broadcast_tokenizer(spark, tokenizer_file)

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for text_slice in iter_text_slices(texts, ENCODE_BYTES):
                counts[text_slice] = count_tokens_fast(
                    get_tokenizer(), single_tokens.value, texts[text_slice]
                )
            yield pa.array(counts)

    return docs.withColumn("n_tokens", token_count(text_or_empty()))

"""Report jobs that run each corpus operator on a directory of tables with production settings.

The directory contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``benchmark``
(``item_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``conversations`` (``conv_id``, ``turn``,
``role``, ``text``). Reports have one row per document unless noted otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from vecspark.llm.byte_bpe import encode_texts
from vecspark.llm.collocations import mine_collocations
from vecspark.llm.decontamination import flag_contaminated
from vecspark.llm.digests import compute_id_digests
from vecspark.llm.documents import text_or_empty
from vecspark.llm.exact_dedup import mark_exact_duplicates, normalized_text
from vecspark.llm.language_model import LanguageModel
from vecspark.llm.licenses import scan_licenses
from vecspark.llm.mixing import mix_sources, assign_cyclic_weights
from vecspark.llm.near_dedup import mark_near_duplicates
from vecspark.llm.prefix_trie import PrefixTrie, build_prefix_trie
from vecspark.llm.repeated_spans import flag_repeated_passages, mark_repeated_spans
from vecspark.llm.token_counts import count_tokens
from vecspark.llm.token_shards import write_token_shards
from vecspark.llm.tokenizer import tokenizer_path
from vecspark.llm.toxicity import ToxicityModel
from vecspark.plans.scratch import scratch
from vecspark.plans.shared import checkpoint, new_temp_path

SOURCE_WEIGHTS = (5, 2, 1)
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def mixed(docs: DataFrame) -> DataFrame:
    """Build a weighted source mix the same size as the corpus, with at most three copies of any document."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.0, max_copies=3
    )


def with_toxicity(docs: DataFrame, sf_dir: str) -> DataFrame:
    """Score ``docs`` with a classifier chain trained on the labelled documents in ``sf_dir``.

    The chain predicts low quality, then toxicity. The low-quality prediction is only a feature for the second model
    and never rejects a document by itself.
    """
    train_docs, labels = (
        read_table(docs.sparkSession, sf_dir, name) for name in ("documents", "labels")
    )
    labels = labels.withColumn("low_quality", col("quality") == 0)
    return ToxicityModel.train(train_docs, labels, ["low_quality", "toxic"]).flag(
        docs, rejected_for=["toxic"]
    )


def write_and_list_shards(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token shards, read them back via the index, and return each document's offset and checksum."""
    spark = docs.sparkSession
    shards = write_token_shards(
        docs,
        folder or new_temp_path(spark, "tokens"),
        tokenizer_path(SHARD_TOKENIZER),
        END_ID,
    )
    stored = shards.read(spark, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "copy"
    )


def summarize_trie_nodes(trie: PrefixTrie) -> DataFrame:
    """Return each node's smallest conversation id, depth, counts and a checksum of the conversation ids ending there."""
    with scratch(trie.nodes.sparkSession) as space:
        digests = compute_id_digests(space, trie.ends, "node", "conv_id")
        columns = (
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        )
        ends_digest = coalesce("sha256", sha2(lit(""), 256)).alias("ends_sha256")
        return checkpoint(
            trie.nodes.join(digests.hint("merge"), "node", "left").select(
                *columns, ends_digest
            )
        )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with source weights cycling through 5, 2 and 1."""
    columns = (
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "rate",
        "copies",
    )
    return mixed(read_table(spark, sf_dir)).select(*columns)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    flagged = flag_contaminated(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "containment")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the model's context length."""
    counts_df = count_tokens(
        read_table(spark, sf_dir).select("doc_id", "text"),
        tokenizer_path(COUNTING_TOKENIZER),
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on the corpus, holding out 10% from training."""
    docs = read_table(spark, sf_dir)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 10 == 0, lit(False))
    with scratch(spark) as space:
        model = LanguageModel.train(docs.filter(~held_out), space.new_path())
        scores = checkpoint(model.score(docs))
    scores = scores.withColumns(
        {"held_out": held_out, "train_tokens": lit(model.layout.tokens).cast("long")}
    )
    columns = (
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scores.select(*columns)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and mark one document per group to keep."""
    docs = read_table(spark, sf_dir).withColumn(
        "text_sha256", sha2(normalized_text(), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing passages of at least 400 bytes that are duplicated in the corpus.

    A duplicate passage of over 50 words but under 400 bytes is kept, but its document is flagged as ``repeated``.
    """
    marked = mark_repeated_spans(
        flag_repeated_passages(read_table(spark, sf_dir)),
        min_bytes=400,
        within="repeats",
    )
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return marked.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "repeated",
        "repeated_share",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's toxicity probability and whether it is rejected as toxic."""
    return with_toxicity(read_table(spark, sf_dir), sf_dir).select(
        "doc_id", "toxic", "toxicity"
    )


def token_shards(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as token shards to ``folder`` (default: a new shared temp directory) and list their contents."""
    return write_and_list_shards(read_table(spark, sf_dir), folder)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near duplicates at 85% five-word shingle similarity and mark one per connected component to keep."""
    marked = mark_near_duplicates(read_table(spark, sf_dir), threshold=0.85)
    return marked.select("doc_id", "n_shingles", "component_id", "kept", "group_size")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses detected in each document, both by the four base phrases alone and by all rules."""
    base_detections = F.filter("detections", lambda detection: detection["base"])
    return scan_licenses(read_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        array_join(array_sort(array_distinct(base_detections["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's byte-level BPE token count, with checksums of the token ids and the decoded text."""
    return encode_texts(
        read_table(spark, sf_dir), tokenizer_path(BYTE_PAIR_RANKS), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shared_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per distinct conversation prefix, with the number of words saved by processing it only once."""
    return summarize_trie_nodes(
        build_prefix_trie(read_table(spark, sf_dir, "conversations"))
    )


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among two- to four-word phrases that occur at least 30 times."""
    return mine_collocations(
        read_table(spark, sf_dir), min_count=30, max_words=4, top=2000
    )

"""Jobs that compress vectors and use the codes to shortlist candidates before reranking at full precision."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hypot, sqrt

from vecspark.functions import vectors
from vecspark.indexes.codecs import (
    ByteCodec,
    Codec,
    PrincipalAxes,
    ProductCodec,
    SignCodec,
    unpack_code_bytes,
)
from vecspark.indexes.codes import CodeIndex, CompressedIndex
from vecspark.indexes.hamming import HammingIndex
from vecspark.indexes.rotation import train_rotated_codec
from vecspark.indexes.stored import select_indexable_records
from vecspark.jobs.tables import (
    PASSAGE_EMBEDDING,
    PERSON,
    PERSON_EMBEDDING,
    PERSON_OTHER_EMBEDDING,
    VectorSearchField,
    Tables,
    write_report,
)
from vecspark.operators.writes import get_deleted_ids
from vecspark.plans.shared import run_concurrently, new_temp_path

_CODE_BYTES = 16
_REDUCED_DIMENSIONS = 16


def train_product_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product-quantize each passage's unit vector to 16 bytes and return the codes, reconstruction and error."""
    tables = Tables(spark, sf_dir)
    searched = PASSAGE_EMBEDDING
    codec = ProductCodec.train(tables.records(searched), searched.space, _CODE_BYTES)
    index = _get_code_index(tables, searched, codec, keep_errors=True)
    columns = (
        "record_id",
        unpack_code_bytes("code", _CODE_BYTES),
        index.codec.restored("code"),
        "squared_error",
    )
    return (
        index.codes()
        .select(*columns)
        .toDF("passage_id", "codes", "restored", "squared_error")
    )


def train_rotated_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize each passage's unit vector to 16 bytes after a learned rotation and compare the error with plain PQ."""
    tables = Tables(spark, sf_dir)
    searched = PASSAGE_EMBEDDING
    records = tables.records(searched)
    space = searched.space
    baseline = ProductCodec.train(records, space, _CODE_BYTES)
    index = _get_code_index(
        tables,
        searched,
        train_rotated_codec(records, space, baseline),
        keep_errors=True,
    )
    return (
        select_indexable_records(records, space)
        .join(index.codes(), "record_id")
        .select(
            col("record_id").alias("passage_id"),
            index.codec.rotated(space, "vector").alias("rotated"),
            unpack_code_bytes("code", _CODE_BYTES).alias("codes"),
            index.codec.product.restored("code").alias("restored"),
            "squared_error",
            baseline.encoded_with_error(space, "vector")["squared_error"].alias(
                "plain_error"
            ),
        )
    )


def quantize_to_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize each person's embedding to one byte per element and return the codes and reconstruction error."""
    tables = Tables(spark, sf_dir)
    searched = PERSON_EMBEDDING
    records = tables.records(searched)
    index = _get_code_index(
        tables, searched, ByteCodec.train(records, searched.space), keep_errors=True
    )
    encoded = index.codes().select(
        "record_id",
        unpack_code_bytes("code", searched.field.dim),
        sqrt("squared_error"),
    )
    invalid_records = records.filter(~searched.space.usable("vector")).selectExpr(
        "record_id", "NULL", "NULL"
    )
    return encoded.union(invalid_records).toDF("person_id", "codes", "error")


def reduce_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each passage's unit vector onto 16 principal components and report how much of its norm is retained."""
    tables = Tables(spark, sf_dir)
    searched = PASSAGE_EMBEDDING
    pca = PrincipalAxes.train(
        tables.records(searched), searched.space, _REDUCED_DIMENSIONS
    )
    reduced = _get_code_index(tables, searched, pca, keep_errors=True).codes()
    with_norms = reduced.withColumn("kept_norm", vectors.norm(col("code")))
    columns = (
        "record_id",
        "code",
        "kept_norm",
        hypot("kept_norm", sqrt("squared_error")),
    )
    return with_norms.select(*columns).toDF(
        "passage_id", "reduced", "kept_norm", "centred_norm"
    )


def compressed_cell_search(
    spark: SparkSession, sf_dir: str, shortlist: int = 100, probe_cells: int = 6
) -> DataFrame:
    """Find each probe's ten most similar persons, shortlisting candidates by k-means cells and 16-byte codes."""
    tables = Tables(spark, sf_dir)
    searched = PERSON_OTHER_EMBEDDING
    path = new_temp_path(spark, "codes")
    CompressedIndex.build(tables.records(searched), searched.space, path, _CODE_BYTES)
    search_params = {
        "shortlist_per_hit": math.ceil(shortlist / 10),
        "probe_cells": probe_cells,
    }
    hits = CompressedIndex.open(spark, path).search(
        tables.probes(searched), 10, **search_params
    )
    return hits.selectExpr(
        "query_id AS probe_id", "record_id AS person_id", "rank", "score AS similarity"
    )


def product_code_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each probe's ten nearest passages using only 16-byte PQ codes, and include the reconstructed vectors."""
    tables = Tables(spark, sf_dir)
    searched = PASSAGE_EMBEDDING
    index = _get_code_index(
        tables,
        searched,
        ProductCodec.train(tables.records(searched), searched.space, _CODE_BYTES),
    )
    hits = index.estimate(tables.probes(searched), 10).withColumn(
        "code", index.codec.restored("code")
    )
    return hits.toDF("probe_id", "rank", "passage_id", "estimate", "restored")


def reduced_vector_search(
    spark: SparkSession, sf_dir: str, shortlist: int = 100
) -> DataFrame:
    """Find each probe's ten most similar passages, shortlisting candidates in a 16-dimensional PCA projection."""
    tables = Tables(spark, sf_dir)
    searched = PASSAGE_EMBEDDING
    records = tables.records(searched)
    index = _get_code_index(
        tables,
        searched,
        PrincipalAxes.train(records, searched.space, _REDUCED_DIMENSIONS),
    )
    hits = index.search(
        tables.probes(searched), 10, records, shortlist, skip_copies=True
    )
    return hits.selectExpr(
        "query_id AS probe_id", "record_id AS passage_id", "rank", "score AS similarity"
    )


def sign_code_search(
    spark: SparkSession, sf_dir: str, shortlist: int = 200
) -> DataFrame:
    """Find each probe's ten most similar passages, shortlisting candidates by Hamming distance between sign codes."""
    tables = Tables(spark, sf_dir)
    searched = PASSAGE_EMBEDDING
    index = _get_code_index(tables, searched, SignCodec(searched.field.dim))
    hits = index.search(
        tables.probes(searched), 10, tables.records(searched), shortlist
    )
    columns = "query_id", "rank", "record_id", col("code_score").cast("int"), "score"
    return hits.select(*columns).toDF(
        "probe_id", "rank", "passage_id", "differing_bits", "similarity"
    )


def sign_code_neighbours(
    spark: SparkSession, sf_dir: str, k: int = 10, folder: str | None = None
) -> DataFrame:
    """Find each passage's ``k`` nearest other passages by sign-code Hamming distance, using multi-index hashing.

    Writes the index to ``folder``, along with a report of the fraction of pairs of distinct codes that were compared.
    """
    searched = PASSAGE_EMBEDDING
    folder = folder or new_temp_path(spark, "codes")
    comparison_counts = []
    HammingIndex.build(
        Tables(spark, sf_dir).records(searched), searched.space, f"{folder}/index"
    )
    index = HammingIndex.open(spark, f"{folder}/index")
    hits = index.neighbours(k, on_pass=comparison_counts.append)
    write_report(
        spark,
        folder,
        [{"share_compared": sum(comparison_counts) / max(1, index.distinct_codes**2)}],
    )
    hits = hits.selectExpr("query_id", "int(rank)", "record_id", "int(score)")
    return hits.toDF("passage_id", "rank", "neighbour_id", "differing_bits")


def sign_codes_within_radius(
    spark: SparkSession, sf_dir: str, bits: int = 20
) -> DataFrame:
    """For each probe, find all passages whose sign codes are at a Hamming distance of at most ``bits``."""
    tables = Tables(spark, sf_dir)
    searched = PASSAGE_EMBEDDING
    index = HammingIndex.build(
        tables.records(searched), searched.space, new_temp_path(spark, "codes")
    )
    hits = index.within(tables.probes(searched), bits)
    return hits.selectExpr(
        "query_id AS probe_id",
        "record_id AS passage_id",
        "int(score) AS differing_bits",
    )


def update_sign_code_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply deletes and inserts to a stored Hamming index, then find each probe's ten nearest sign codes."""
    tables = Tables(spark, sf_dir)
    searched = PERSON_OTHER_EMBEDDING
    path = new_temp_path(spark, "codes")
    build_index = partial(
        HammingIndex.build, tables.records(searched), searched.space, path
    )
    index, new_records = run_concurrently(
        spark, [build_index, partial(tables.inserted, searched)]
    )
    index.update(
        new_records, get_deleted_ids(tables.read("delete_requests"), PERSON.name)
    )
    hits = HammingIndex.open(spark, path).search(tables.probes(searched), 10)
    return hits.selectExpr(
        "query_id AS probe_id",
        "rank",
        "record_id AS person_id",
        "int(score) AS differing_bits",
    )


def byte_code_search(
    spark: SparkSession, sf_dir: str, shortlist: int = 100
) -> DataFrame:
    """Find each probe's ten nearest persons, shortlisting candidates with 8-bit scalar quantization."""
    tables = Tables(spark, sf_dir)
    searched = PERSON_EMBEDDING
    records = tables.records(searched)
    index = _get_code_index(
        tables, searched, ByteCodec.train(records, searched.space, clip=0.002)
    )
    hits = index.search(
        tables.probes(searched), 10, records, shortlist, skip_copies=True
    )
    return hits.selectExpr(
        "query_id AS probe_id", "record_id AS person_id", "rank", "score AS distance"
    )


def _get_code_index(
    tables: Tables, searched: VectorSearchField, codec: Codec, **settings
) -> CodeIndex:
    path = new_temp_path(tables.spark, "codes")
    CodeIndex.build(tables.records(searched), searched.space, path, codec, **settings)
    return CodeIndex.open(tables.spark, path)

"""Convert raw documents to token shards for training: ``python corpus_pipeline.py TABLES SHARDS``.

Removes toxic documents, then near-duplicates, then documents that contain a benchmark item. The remainder is
resampled by source weight and tokenized. Each stage's output is written as Parquet and read by the next stage.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from vecspark.llm import jobs
from vecspark.llm.decontamination import flag_contaminated
from vecspark.llm.documents import select_rows_with
from vecspark.llm.mixing import explode_copies
from vecspark.llm.near_dedup import mark_near_duplicates
from vecspark.plans.scratch import scratch
from vecspark.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the classifier chain flags as toxic.

    Texts with no words are kept, and all rows are kept if there are no labels. Long texts are scored without
    truncation, duplicate rows get the same result, and a score equal to the threshold is kept.
    """
    return select_rows_with(
        docs, lambda df: jobs.with_toxicity(df, sf_dir).filter(~col("toxic"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    Texts with no words are kept, and duplicate rows are kept once. Long texts are compared without truncation.
    If different texts share the smallest id, one of them is chosen deterministically.
    """
    return select_rows_with(
        docs, lambda df: mark_near_duplicates(df, set_sizes=False).filter("kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item.

    Texts with no words are kept, and all rows are kept if the benchmark is empty. Long texts are searched without
    truncation, duplicate rows get the same result, and a containment score equal to the threshold is dropped.
    """
    benchmark = jobs.read_table(spark, sf_dir, "benchmark")
    return select_rows_with(
        docs, lambda df: flag_contaminated(df, benchmark).filter(~col("contaminated"))
    )


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row zero to three times with its original id.

    Null is treated as its own source, and texts with no words are dropped. Long texts are never partially sampled.
    Duplicate rows get the same number of copies, and ties are broken by hash.
    """
    return select_rows_with(docs, lambda df: explode_copies(jobs.mixed(df)))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row, including copies, to token shards and return a listing of their contents.

    A null text is stored as just the end-of-text token id. Long texts are encoded without truncation. Rows with the
    same id are stored consecutively and numbered by ``copy``.
    """
    return jobs.write_and_list_shards(docs, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_by_source),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write shards to ``folder`` (default: a new folder in the shared folder).

    Every stage accepts an empty table and nulls in any column. All but the last pass every column through unchanged,
    regardless of its name. Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """
    *intermediate_stages, (_, final_stage) = STAGES
    docs = jobs.read_table(spark, sf_dir)
    with ExitStack() as input_stack:
        for _, stage in intermediate_stages:
            with ExitStack() as output_stack:
                docs = output_stack.enter_context(scratch(spark)).write(
                    stage(spark, docs, sf_dir)
                )
                input_stack.close()
                input_stack.push(output_stack.pop_all())
        return final_stage(spark, docs, sf_dir, folder)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("shards", help="new folder for the token shards")
    arguments = parser.parse_args()
    listing = run(build_session(), arguments.tables, arguments.shards)
    listing.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()

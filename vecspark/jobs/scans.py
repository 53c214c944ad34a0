"""Jobs that read records without ranking them: scans, filters, lookups and vector validation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    max_by,
    regexp_extract,
    sort_array,
    when,
)

from vecspark.functions import vectors
from vecspark.functions.predicates import Filter
from vecspark.jobs.tables import (
    PASSAGE,
    PASSAGE_EMBEDDING,
    PERSON,
    PRODUCT,
    Tables,
    write_report,
)
from vecspark.operators.lookups import (
    fetch_with_status,
    fetch_for_calls,
    lookup_records,
)
from vecspark.operators.scans import (
    filter_records,
    get_earliest_records,
    select_scalar_fields,
    nullify_vectors,
)
from vecspark.operators.validation import find_length_mismatches
from vecspark.plans.ranking import add_row_numbers
from vecspark.plans.shared import run_concurrently, new_temp_path, union_all
from vecspark.schema import names
from vecspark.sources.skipping import KeyedTable, candidate_files
from vecspark.sources.snapshots import Snapshot


def scan_without_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the scalar fields of all persons. Vector columns are set to null without being read."""
    return nullify_vectors(Tables(spark, sf_dir).read("persons"), PERSON)


def filter_text_equals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return persons whose city equals Orvendale, including their vectors."""
    return filter_records(
        Tables(spark, sf_dir).read("persons"),
        PERSON,
        Filter("Person", "city", "eq", "Orvendale"),
    )


def filter_equals_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return passages whose topic is null."""
    passages = Tables(spark, sf_dir).read("passages")
    return select_scalar_fields(
        filter_records(passages, PASSAGE, Filter("Passage", "topic", "eq", None)),
        PASSAGE,
    )


def filter_number_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return products with a price of at least 10 and less than 50."""
    bounds = Filter("Product", "price", "gte", 10), Filter("Product", "price", "lt", 50)
    return filter_records(Tables(spark, sf_dir).read("products"), PRODUCT, *bounds)


def filter_text_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return products with a name between Kelvuth (exclusive) and Tarnuvo (inclusive), compared by code point."""
    bounds = Filter("Product", "name", "gt", "Kelvuth"), Filter(
        "Product", "name", "lte", "Tarnuvo"
    )
    return filter_records(Tables(spark, sf_dir).read("products"), PRODUCT, *bounds)


def filter_conjunction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return persons in Orvendale aged 25 to 40 with a rating above 3.5."""
    bounds = Filter("Person", "age", "gte", 25), Filter("Person", "age", "lte", 40)
    filtered = filter_records(
        filter_text_equals(spark, sf_dir),
        PERSON,
        *bounds,
        Filter("Person", "rating", "gt", 3.5),
    )
    return select_scalar_fields(filtered, PERSON)


def first_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 100 persons in insertion order."""
    return get_earliest_records(
        Tables(spark, sf_dir).read("persons"), PERSON, 100
    ).select("rank", *PERSON.columns)


def first_filtered_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 100 products, in insertion order, with a price above 100."""
    filtered = filter_records(
        Tables(spark, sf_dir).read("products"),
        PRODUCT,
        Filter("Product", "price", "gt", 100),
    )
    return get_earliest_records(filtered, PRODUCT, 100).select("rank", *PRODUCT.columns)


def fetch_by_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records requested by each lookup call. Missing IDs and unknown collections produce no rows."""
    tables = Tables(spark, sf_dir)
    return fetch_for_calls(tables.read("id_lookups"), tables.collections())


def fetch_one_checked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each point in the write log has zero, one or multiple matches in the dump."""
    tables = Tables(spark, sf_dir)
    keys = ["collection", "point_id"]
    return fetch_with_status(
        tables.read("point_writes"), tables.read("service_points"), keys, ["payload"]
    )


def fetch_with_file_skipping(
    spark: SparkSession, sf_dir: str, files: int = 200, folder: str | None = None
) -> DataFrame:
    """Write persons and service points to ``files`` files each, then look up IDs using file skipping.

    Returns each ID with its candidate files and lookup result. Writes the tables to ``folder``, along with a
    report of the number of files opened.
    """
    tables, folder = Tables(spark, sf_dir), folder or new_temp_path(spark, "skipping")

    def fetch(
        name: str, sort_col: str, value_col: str, keys: tuple[str, ...], ids: DataFrame
    ) -> tuple[DataFrame, dict]:
        table = _write_keyed_table(
            tables.read(name), sort_col, keys, files, f"{folder}/{name}"
        )
        distinct_ids = table.distinct(ids)
        file_numbers = sort_array(
            collect_set(regexp_extract("file", r"file_no=(\d+)/[^/]*$", 1).cast("int"))
        )
        candidates = (
            candidate_files(distinct_ids, table.summaries())
            .groupBy(*keys)
            .agg(file_numbers.alias("candidates"))
        )
        paths = table.paths_for(distinct_ids.frame)
        matches = lookup_records(
            distinct_ids, table.snapshot.read(table.name, paths), keys
        ).groupBy(*keys)
        matches = matches.agg(
            count("*").alias("records"), max_by(value_col, sort_col).alias("content")
        )
        result = (
            distinct_ids.frame.join(candidates, list(keys), "left")
            .join(matches, list(keys), "left")
            .select(
                lit(name).alias("source_table"),
                (col("collection") if "collection" in keys else lit(PERSON.name)).alias(
                    "collection"
                ),
                col(keys[-1]).cast("string").alias("asked_id"),
                coalesce("candidates", array()).alias("candidate_files"),
                coalesce("records", lit(0)).alias("records"),
                "content",
            )
        )
        return result, {
            "table": name,
            "ids": distinct_ids.rows,
            "files_opened": len(paths),
        }

    lookups = tables.read("id_lookups").filter(col("collection") == PERSON.name)
    tasks = [
        partial(
            fetch,
            "persons",
            "person_id",
            "name",
            ("person_id",),
            lookups.selectExpr("record_id AS person_id"),
        ),
        partial(
            fetch,
            "service_points",
            "dump_no",
            "payload",
            ("collection", "point_id"),
            tables.read("point_writes"),
        ),
    ]
    results, report = zip(*run_concurrently(spark, tasks))
    write_report(spark, folder, list(report))
    return union_all(results)


def validate_vector_lengths(
    spark: SparkSession, sf_dir: str, fail: bool = False
) -> DataFrame:
    """Report stored or incoming vectors whose length differs from the schema, or raise an error if ``fail`` is set."""
    tables = Tables(spark, sf_dir)
    sources = [
        ("persons", PERSON, "person_id"),
        ("passages", PASSAGE, "passage_id"),
        ("new_persons", PERSON, "insert_no"),
    ]
    reports = (
        find_length_mismatches(tables.read(table), schema, key, fail)
        .withColumnRenamed(key, "row_id")
        .select(lit(table).alias("source_table"), "*")
        for table, schema, key in sources
    )
    return union_all(reports).distinct()


def vector_lengths_and_norms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dimension and Euclidean norm of each vector field for every person."""
    unpivoted = (
        Tables(spark, sf_dir)
        .read("persons")
        .unpivot("person_id", names(PERSON.vectors), "field", "vector")
    )
    stats = {
        "dim": vectors.dimension(col("vector")),
        "norm": vectors.norm(col("vector")),
    }
    return unpivoted.withColumns(stats).drop("vector")


def normalize_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each passage's vector to unit length. Invalid vectors become null."""
    unit_vector = when(
        PASSAGE_EMBEDDING.space.usable("embedding"), vectors.normalize(col("embedding"))
    )
    return (
        Tables(spark, sf_dir)
        .read("passages")
        .select("passage_id", unit_vector.alias("unit_vector"))
    )


def _write_keyed_table(
    rows: DataFrame, sort_col: str, keys: tuple[str, ...], files: int, path: str
) -> KeyedTable:
    """Write rows sorted by ``sort_col`` to ``files`` evenly sized files, numbered from 0, and return the table."""
    if files < 1:
        raise ValueError(f"A table needs at least one file, got {files}")
    numbered, row_count = add_row_numbers(rows, [sort_col], "place", after=-1)
    with_file_no = numbered.withColumn(
        "file_no", expr(f"int({files} * place div {max(1, row_count)})")
    ).drop("place")
    draft = Snapshot.latest(rows.sparkSession, path).draft()
    draft.replace(
        "rows",
        with_file_no.repartition("file_no").sortWithinPartitions("file_no", sort_col),
        "file_no",
    )
    KeyedTable(draft, "rows", keys).summarize()
    return KeyedTable(draft.publish(), "rows", keys)

"""Sample collection schemas and helpers shared across test modules."""

import re

import numpy as np
import pyarrow as pa

from vecspark.schema import CollectionSchema, Field, vector_field

ITEM = CollectionSchema(
    "Item",
    (
        Field("label", "str"),
        Field("size", "int"),
        vector_field("place", 2, "euclidean"),
    ),
    id_column="item_id",
)
NOTE = CollectionSchema(
    "Note", (Field("text", "str"), Field("weight", "float"), Field("done", "bool"))
)


def make_item_inserts(spark, *rows):
    return spark.createDataFrame(
        list(rows), "insert_no long, label string, size long, place array<float>"
    )


def make_delete_calls(spark, *rows):
    schema = "delete_no long, collection string, record_id long, held_collection string, held_id long"
    return spark.createDataFrame(list(rows), schema)


def make_clustered_vectors(count, dim, seed=0):
    """Generate clustered vectors with low intrinsic dimensionality to mimic embeddings."""
    cluster_rng = np.random.default_rng(dim)
    sample_rng = np.random.default_rng(seed)
    centres = 4 * cluster_rng.normal(size=(5, dim))
    directions = cluster_rng.normal(size=(4, dim))
    return (
        centres[sample_rng.integers(5, size=count)]
        + sample_rng.normal(size=(count, 4)) @ directions
    ).astype(np.float32)


def _make_vectors_df(spark, col_names, vectors, ids, columns):
    vector_array = pa.array(
        [None if vector is None else list(vector) for vector in vectors],
        pa.list_(pa.float32()),
    )
    ids = pa.array(range(len(vector_array)), pa.int64()) if ids is None else list(ids)
    return spark.createDataFrame(
        pa.table({**dict(zip(col_names, (ids, vector_array))), **columns})
    )


def make_records_df(spark, vectors, ids=None, **columns):
    return _make_vectors_df(spark, ("record_id", "vector"), vectors, ids, columns)


def make_queries_df(spark, vectors, ids=None, **columns):
    return _make_vectors_df(spark, ("query_id", "query_vector"), vectors, ids, columns)


def rows(df, *columns):
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def column(df, name, *order_cols):
    return [row[name] for row in df.orderBy(*order_cols or [name]).collect()]


def collect_hit_lists(results_df):
    hit_lists = {}
    for hit in results_df.orderBy("query_id", "rank").collect():
        hit_lists.setdefault(hit.query_id, []).append(hit.record_id)
    return hit_lists


def collect_hit_tuples(results_df):
    return results_df.select("query_id", "record_id", "rank", "score").collect()


def get_physical_plan(df):
    """Return the formatted physical plan with Spark's expression IDs removed."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return re.sub(r"#\d+L?", "", explain(df._jdf.queryExecution(), "formatted"))

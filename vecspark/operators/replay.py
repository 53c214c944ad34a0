"""Point-in-time replay of logged searches against a collection.

Instead of replaying writes sequentially, each record carries a validity interval and each search gets two extra
filters comparing that interval with its timestamp, so all searches run in one batch.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, concat, lit, struct, unix_micros

from vecspark.functions.vectors import INFINITY
from vecspark.operators.requests import answer
from vecspark.schema import CollectionSchema, Field


def answer_in_time(
    requests: DataFrame, declaration: CollectionSchema, lifetimes: DataFrame
) -> DataFrame:
    """Run ``answer`` as of each request's ``sent_at``, with only earlier writes visible; see ``with_lifetimes``."""
    validity_bounds = {
        "inserted_at": (-INFINITY, "lt"),
        "deleted_at": (INFINITY, "gte"),
    }
    records = lifetimes.withColumns(
        {
            name: coalesce(_to_epoch_micros(name), lit(default))
            for name, (default, _) in validity_bounds.items()
        }
    )
    filter_specs = [
        (declaration.name, name, op, None, _to_epoch_micros("sent_at"))
        for name, (_, op) in validity_bounds.items()
    ]
    validity_filters = [struct(*map(lit, spec)) for spec in filter_specs]
    filters = concat(
        coalesce("filters", array()),
        array(*validity_filters).cast(requests.schema["filters"].dataType),
    )
    temporal_schema = replace(
        declaration,
        fields=[
            *declaration.fields,
            *(Field(name, "float") for name in validity_bounds),
        ],
    )
    return answer(requests.withColumn("filters", filters), {temporal_schema: records})


def _to_epoch_micros(timestamp_column: str) -> Column:
    """Convert a timestamp to epoch microseconds as a double, which is exact until the year 2255."""
    return unix_micros(timestamp_column).cast("double")

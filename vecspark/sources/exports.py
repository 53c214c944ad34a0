"""Export collections in the three bulk-load formats used by vector services.

Exporting a collection writes the following under ``<folder>/<name>/``:

* ``definition.json``, which the service uses to create the collection; an existing file is not overwritten
* ``<export>/rows``, the records with newly generated UUIDs
* ``<export>/ids``, the mapping from ``record_id`` to ``point_id``
* ``<export>/rejected``, the records that a service would reject, with a ``_reason``
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    date_format,
    expr,
    lit,
    struct,
    when,
)

from vecspark.functions.ids import fingerprint, generate_uuid
from vecspark.functions.json_objects import TIMESTAMP_FORMAT, to_json_object
from vecspark.operators.validation import export_rejection_reason
from vecspark.plans.shared import run_concurrently
from vecspark.schema import CollectionSchema, Field, names
from vecspark.sources import files

_log = logging.getLogger(__name__)

NAMED_VECTORS_TYPE = "array<struct<name:string,elements:array<float>>>"
_NAMED_DOUBLE_VECTORS_TYPE = "array<struct<name:string,elements:array<double>>>"
PROPERTIES_TYPE = (
    "array<struct<name:string,data_type:string,text_value:string,number_value:double>>"
)

# Services with typed properties rank Euclidean fields by the squared distance.
_OBJECT_METRICS = {"euclidean": "squared_euclidean", "cosine": "cosine"}


@dataclass(frozen=True)
class ExportResult:
    """The output of an export, read back from the written files."""

    name: str
    definition: dict
    rows: DataFrame
    ids: DataFrame
    rejected: DataFrame


def export_named_vectors(
    records: DataFrame, declaration: CollectionSchema, folder: str
) -> ExportResult:
    """Export points as JSON Lines, with named ``vectors`` and a JSON ``payload`` of the scalar fields."""
    definition = {
        "name": declaration.name,
        "vectors": [_vector_definition(f, f.metric) for f in declaration.vectors],
    }
    columns = point_columns(declaration)
    return _write_export(
        records,
        declaration,
        folder,
        definition,
        columns,
        export_rejection_reason(declaration),
        "json",
    )


def point_columns(declaration: CollectionSchema) -> dict[str, Column]:
    """Return the expressions that convert a record to a point's ``vectors`` and ``payload``."""
    return {
        "vectors": _named_vectors(declaration),
        "payload": to_json_object(declaration.scalars),
    }


def export_single_vectors(
    records: DataFrame, declaration: CollectionSchema, folder: str
) -> ExportResult:
    """Export JSON Lines with ``vector_values`` and a ``payload``. Raises unless there is exactly one vector field."""
    field = declaration.only_vector()
    definition = {
        "name": declaration.name.lower(),
        "dimension": field.dim,
        "metric": field.metric,
    }
    columns = {
        "vector_values": col(field.name),
        "payload": to_json_object(declaration.scalars),
    }
    rejection_reason = export_rejection_reason(declaration, allow_null=False)
    return _write_export(
        records, declaration, folder, definition, columns, rejection_reason, "json"
    )


def export_objects(
    records: DataFrame, declaration: CollectionSchema, folder: str
) -> ExportResult:
    """Export objects with text or number ``properties`` and named ``vectors``, using Parquet to preserve NaN."""
    definition = {
        "name": declaration.name,
        "properties": [
            {"name": field.name, "data_type": _property_type(field)}
            for field in declaration.scalars
        ],
        "vectors": [
            _vector_definition(field, _OBJECT_METRICS[field.metric])
            for field in declaration.vectors
        ],
    }
    properties = array(*map(_encode_property, declaration.scalars)).cast(
        PROPERTIES_TYPE
    )
    columns = {"properties": properties, "vectors": _named_vectors(declaration)}
    return _write_export(
        records,
        declaration,
        folder,
        definition,
        columns,
        export_rejection_reason(declaration),
        "parquet",
    )


def compare_with_export(
    records: DataFrame,
    declaration: CollectionSchema,
    export: ExportResult,
    imported_df: DataFrame,
) -> DataFrame:
    """Return each ``record_id`` with its export/import round-trip ``status``: intact, changed, rejected or missing.

    ``imported_df`` must contain ``point_id`` and the declared fields. Only content hashes are shuffled.
    """
    content_hash = fingerprint(*map(col, names(declaration.fields)))
    record_id = col(declaration.id_column).alias("record_id")
    imported_hashes = imported_df.select(
        "point_id", content_hash.alias("returned")
    ).join(export.ids, "point_id")
    rejected_ids = export.rejected.select(record_id, lit("rejected").alias("refused"))
    status = expr(
        "CASE WHEN returned = sent THEN 'intact' WHEN returned != sent THEN 'changed' END"
    )
    return (
        records.select(record_id, content_hash.alias("sent"))
        .join(imported_hashes, "record_id", "left")
        .join(rejected_ids, "record_id", "left")
        .select(
            "record_id", coalesce(status, "refused", lit("missing")).alias("status")
        )
    )


def _write_export(
    records: DataFrame,
    declaration: CollectionSchema,
    folder: str,
    definition: dict,
    columns: dict[str, Column],
    rejection_reason: Column,
    row_format: str,
) -> ExportResult:
    spark = records.sparkSession
    name = definition["name"]
    definition_file = f"{folder}/{name}/definition.json"
    export_path = f"{folder}/{name}/export-{uuid.uuid4().hex}"
    _log.info("Exporting %s to %s", declaration.name, export_path)
    if not files.exists(spark, definition_file):
        files.write_json_atomic(spark, definition_file, definition)

    def write_and_reload(
        subfolder: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        df.write.save(f"{export_path}/{subfolder}", file_format)
        return spark.read.load(f"{export_path}/{subfolder}", file_format, df.schema)

    record_id = col(declaration.id_column)
    point_id = generate_uuid(record_id).alias("point_id")

    def write_rows() -> DataFrame:
        output_columns = [
            column.alias(column_name) for column_name, column in columns.items()
        ]
        return write_and_reload(
            "rows",
            records.filter(rejection_reason.isNull()).select(point_id, *output_columns),
            row_format,
        )

    def write_ids_and_rejected() -> tuple[DataFrame, DataFrame]:
        """Write the rejected records, then derive the id mapping with an anti join to avoid rescanning the vectors."""
        rejected_df = write_and_reload(
            "rejected",
            records.withColumn("_reason", rejection_reason).filter(
                "_reason IS NOT NULL"
            ),
        )
        accepted_ids = records.select(record_id).join(
            rejected_df, declaration.id_column, "left_anti"
        )
        return (
            write_and_reload(
                "ids", accepted_ids.select(record_id.alias("record_id"), point_id)
            ),
            rejected_df,
        )

    rows_df, (ids_df, rejected_df) = run_concurrently(
        spark, [write_rows, write_ids_and_rejected]
    )
    return ExportResult(
        name, files.read_json(spark, definition_file), rows_df, ids_df, rejected_df
    )


def _vector_definition(field: Field, metric: str) -> dict:
    return {"name": field.name, "size": field.dim, "metric": metric}


def _named_vectors(declaration: CollectionSchema) -> Column:
    entries = [
        when(col(name).isNotNull(), struct(lit(name), col(name).alias("elements")))
        for name in names(declaration.vectors)
    ]
    has_doubles = any(field.kind == "double_vector" for field in declaration.vectors)
    return array_compact(
        array(*entries).cast(
            _NAMED_DOUBLE_VECTORS_TYPE if has_doubles else NAMED_VECTORS_TYPE
        )
    )


def _property_type(field: Field) -> str:
    return "text" if field.travels_as_text else "number"


def _encode_property(field: Field) -> Column:
    value = (
        date_format(field.name, TIMESTAMP_FORMAT)
        if field.kind == "timestamp"
        else col(field.name)
    )
    text, number = (value, lit(None)) if field.travels_as_text else (lit(None), value)
    values = text.cast("string").alias("text_value"), number.cast("double").alias(
        "number_value"
    )
    return struct(lit(field.name), lit(_property_type(field)), *values)

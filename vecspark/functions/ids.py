"""Identifiers that are stable across Spark task retries."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    substring,
    translate,
    xxhash64,
)


def generate_uuid(key: Column) -> Column:
    """Generate a version 4 UUID for each distinct ``key``. Each call produces a new set of UUIDs.

    The random bits are a hash of the key and a salt generated per call. Unlike ``uuid()``, the column has
    the same value across task retries and in every table written from it, regardless of row order.
    """
    digest = sha2(concat(lit(secrets.token_hex(16)), key.cast("string")), 256)
    variant = translate(substring(digest, 64, 1), "0123456789abcdef", "89ab" * 4)
    return regexp_replace(
        concat(variant, digest),
        r"^(.)(.{8})(.{4})(.{3})(.{3})(.{12}).*$",
        "$2-$3-4$4-$1$5-$6",
    )


def fingerprint(*cols: Column) -> Column:
    """Return a 128-bit hash string to use as a compact grouping or join key in place of wide columns."""
    # Spark's hash skips nulls, so hash a null indicator for each column as well.
    hash_inputs = (
        [expr for col in cols for expr in (col.isNull(), col)]
        if len(cols) > 1
        else cols
    )
    return concat_ws(
        "-", F.hex(xxhash64(*hash_inputs)), F.hex(xxhash64(lit(1), *hash_inputs))
    )

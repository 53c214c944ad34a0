"""Collection declarations: named scalar fields, and vector fields with a dimension and a metric."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

METRICS = ("cosine", "euclidean")

_DATA_TYPES = {
    "str": StringType(),
    "int": LongType(),
    "float": DoubleType(),
    "bool": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "vector": ArrayType(FloatType()),
    "double_vector": ArrayType(DoubleType()),
    **{
        f"decimal({n},{scale})": DecimalType(n, scale)
        for n in range(1, 39)
        for scale in range(n + 1)
    },
}
_SUPPORTED_TYPE_NAMES = [
    *(kind for kind in _DATA_TYPES if not kind.startswith("decimal")),
    "decimal(precision,scale)",
]
_ID_TYPES = {"sequential": LongType(), "uuid": StringType()}


def _validate_name(name: str) -> None:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a valid name: use a letter, then letters, digits or underscores"
        )


@dataclass(frozen=True)
class Field:
    """One field of a collection. Vector fields, and only they, have a dimension and a metric.

    Scalar kinds are ``str``, ``int``, ``float``, ``bool``, ``date``, ``timestamp`` and, for example, ``decimal(9,2)``.
    """

    name: str
    kind: str
    dim: int | None = None
    metric: str | None = None

    def __post_init__(self) -> None:
        _validate_name(self.name)
        if self.kind not in _DATA_TYPES:
            raise ValueError(
                f"Field {self.name} has kind {self.kind!r}; expected one of {_SUPPORTED_TYPE_NAMES}"
            )
        if not self.is_vector:
            if self.dim is not None or self.metric is not None:
                raise ValueError(
                    f"Field {self.name} is not a vector, so it takes no dimension or metric"
                )
        elif self.metric not in METRICS:
            raise ValueError(
                f"Field {self.name} has metric {self.metric!r}; expected one of {METRICS}"
            )
        elif not isinstance(self.dim, int) or self.dim < 1:
            raise ValueError(
                f"Field {self.name} needs a dimension of at least 1, got {self.dim!r}"
            )

    @property
    def is_vector(self) -> bool:
        return isinstance(self.data_type, ArrayType)

    @property
    def is_time(self) -> bool:
        return self.kind in ("date", "timestamp")

    @property
    def travels_as_text(self) -> bool:
        """Whether formats that know only texts and numbers carry the field as a text."""
        return self.kind == "str" or self.is_time

    @property
    def is_exact_number(self) -> bool:
        return isinstance(self.data_type, (LongType, DecimalType))

    @property
    def data_type(self) -> DataType:
        return _DATA_TYPES[self.kind]


def vector_field(name: str, dim: int, metric: str, double: bool = False) -> Field:
    """Declare a vector of ``dim`` numbers, in single or ``double`` precision, that is searched under ``metric``."""
    return Field(name, "double_vector" if double else "vector", dim, metric)


@dataclass(frozen=True)
class CollectionSchema:
    """A collection's name, its fields, and whether its ids are ``sequential`` numbers or ``uuid`` texts."""

    name: str
    fields: tuple[Field, ...]
    id_column: str = "record_id"
    ids: str = "sequential"

    def __post_init__(self) -> None:
        object.__setattr__(self, "fields", tuple(self.fields))
        _validate_name(self.name)
        _validate_name(self.id_column)
        if self.ids not in _ID_TYPES:
            raise ValueError(
                f"Collection {self.name} has ids {self.ids!r}; expected one of {list(_ID_TYPES)}"
            )
        if len({column.lower() for column in self.columns}) < len(self.columns):
            raise ValueError(f"Collection {self.name} names a column twice")

    @classmethod
    def from_dict(cls, stored: dict) -> CollectionSchema:
        """The inverse of ``dataclasses.asdict``."""
        return cls(
            **{**stored, "fields": [Field(**field) for field in stored["fields"]]}
        )

    @classmethod
    def from_schema(cls, name: str, schema: StructType) -> CollectionSchema:
        """The declaration of records whose first column is the id and whose vector columns carry their metadata."""
        kinds = {data_type: kind for kind, data_type in _DATA_TYPES.items()}
        id_column, *columns = schema
        fields = [
            Field(
                c.name,
                kinds.get(c.dataType, c.dataType.simpleString()),
                *map(c.metadata.get, ("dim", "metric")),
            )
            for c in columns
        ]
        return cls(
            name,
            fields,
            id_column.name,
            "uuid" if id_column.dataType == _ID_TYPES["uuid"] else "sequential",
        )

    @property
    def scalars(self) -> list[Field]:
        return [field for field in self.fields if not field.is_vector]

    @property
    def vectors(self) -> list[Field]:
        return [field for field in self.fields if field.is_vector]

    @property
    def columns(self) -> list[str]:
        """The id column, then the fields."""
        return [self.id_column, *names(self.fields)]

    @property
    def schema(self) -> StructType:
        """The records' schema. Dimension and metric travel into Parquet files as column metadata."""
        schema = StructType().add(self.id_column, _ID_TYPES[self.ids])
        for field in self.fields:
            metadata = (
                {"dim": field.dim, "metric": field.metric} if field.is_vector else None
            )
            schema.add(field.name, field.data_type, metadata=metadata)
        return schema

    def scalar(self, name: str) -> Field:
        return self._find(name, self.scalars, "scalar")

    def vector(self, name: str) -> Field:
        return self._find(name, self.vectors, "vector")

    def only_vector(self) -> Field:
        """The vector field of a collection that must have exactly one."""
        if len(self.vectors) != 1:
            raise ValueError(
                f"Collection {self.name} has {len(self.vectors)} vector fields; exactly one is needed"
            )
        return self.vectors[0]

    def _find(self, name: str, among: list[Field], label: str) -> Field:
        for field in among:
            if field.name == name:
                return field
        raise ValueError(f"Collection {self.name} has no {label} field {name!r}")


def names(fields: tuple[Field, ...] | list[Field]) -> list[str]:
    """The names of ``fields``, in order."""
    return [field.name for field in fields]

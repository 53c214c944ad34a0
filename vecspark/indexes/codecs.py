"""Vector compression codecs. Each codec is a small model trained in passes over the full dataset."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, percentile_approx, posexplode

from vecspark.functions.matrices import (
    ArrowColumn,
    find_nearest_centres,
    rowwise_dot,
    to_binary,
    to_byte_matrix,
    to_list_array,
    to_matrix,
)
from vecspark.functions.vectors import normalize
from vecspark.indexes.lookup_tables import TableHits
from vecspark.indexes.stored import select_indexable_records
from vecspark.operators.bucket_search import Search
from vecspark.operators.kmeans import train_centroids
from vecspark.operators.space import Space
from vecspark.plans.bounded import sum_over_batches


class Codec:
    """Base class for encoding points as compact codes and reconstructing points from those codes."""

    code_type: ClassVar[str] = "binary"
    # Whether queries are also encoded, rather than compared at full precision with decoded records.
    encodes_queries: ClassVar[bool] = False

    def encode(self, points: np.ndarray) -> pa.Array:
        raise NotImplementedError

    def decode(self, codes: ArrowColumn) -> np.ndarray:
        raise NotImplementedError

    def search_space(self, space: Space) -> Space:
        """Return the space used to search the encoded vectors of ``space``."""
        return Space(space.dim, space.measure, self.decode)

    def search(self, vectors: Search) -> Search:
        """Convert a search spec over raw vectors into one over their codes."""
        return replace(vectors, space=self.search_space(vectors.space))

    def encoded(self, space: Space, vector: str) -> Column:
        """Encode a column of valid vectors."""

        @arrow_udf(self.code_type)
        def encode(vectors: pa.Array) -> pa.Array:
            return self.encode(space.points(vectors))

        return encode(vector)

    def encoded_with_error(self, space: Space, vector: str) -> Column:
        """Return a struct of the ``code`` and the ``squared_error`` between the point and its reconstruction."""

        @arrow_udf(f"code {self.code_type}, squared_error double")
        def encode(vectors: pa.Array) -> pa.Array:
            points = space.points(vectors)
            codes = self.encode(points)
            residuals = points - self.decode(codes)
            return pa.StructArray.from_arrays(
                [codes, pa.array(rowwise_dot(residuals, residuals))],
                ["code", "squared_error"],
            )

        return encode(vector)

    def restored(self, code_column: str) -> Column:
        """Reconstruct points from a column of codes."""

        @arrow_udf("array<double>")
        def decode(codes: pa.Array) -> pa.Array:
            return to_list_array(self.decode(codes))

        return decode(code_column)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per array."""
        arrays = {
            field.name: np.asarray(getattr(self, field.name), np.float64)
            for field in fields(self)
        }
        table = {
            "codec": [type(self).__name__] * len(arrays),
            "name": list(arrays),
            "shape": pa.array(
                [array.shape for array in arrays.values()], pa.list_(pa.int32())
            ),
            "values": pa.array(
                [array.ravel() for array in arrays.values()], pa.list_(pa.float64())
            ),
        }
        return spark.createDataFrame(pa.table(table)).coalesce(1)

    @staticmethod
    def from_frame(model: DataFrame) -> Codec:
        rows = model.toArrow().to_pylist()
        codec_class = next(
            subclass
            for subclass in Codec.__subclasses__()
            if subclass.__name__ == rows[0]["codec"]
        )
        return codec_class(
            **{row["name"]: np.reshape(row["values"], row["shape"]) for row in rows}
        )


@dataclass(frozen=True, eq=False)
class ProductCodec(Codec):
    """Product quantization: one byte per subvector, holding the index of the nearest of 256 trained codewords."""

    codewords: np.ndarray
    book_sizes: np.ndarray

    @classmethod
    def train(
        cls,
        records: DataFrame,
        space: Space,
        slices: int = 16,
        tolerance: float = 0.015,
        seed: int = 0,
        start: list[np.ndarray] | None = None,
    ) -> ProductCodec:
        valid_records = select_indexable_records(records, space)
        row_count = records.count()
        return cls.of(
            train_centroids(
                valid_records,
                row_count,
                space,
                256,
                slices,
                tolerance,
                seed=seed,
                start=start,
            )
        )

    @classmethod
    def of(cls, codebooks: list[np.ndarray]) -> ProductCodec:
        codewords = np.stack(
            [
                np.pad(codebook, [(0, 256 - len(codebook)), (0, 0)])
                for codebook in codebooks
            ]
        )
        return cls(codewords, np.array([len(codebook) for codebook in codebooks]))

    @property
    def books(self) -> list[np.ndarray]:
        return [
            codebook[:size]
            for codebook, size in zip(self.codewords, self.book_sizes.astype(int))
        ]

    def search(self, vectors: Search) -> Search:
        """Use lookup tables for distances, which are additive over subvectors. Angles are not, so they need decoding."""
        decoding_search = super().search(vectors)
        if vectors.space.ignores_length:
            return decoding_search
        return replace(decoding_search, keeper=partial(TableHits, self.codewords))

    def encode(self, points: np.ndarray) -> pa.Array:
        subspaces = zip(
            np.hsplit(points, len(self.codewords)),
            self.codewords,
            self.book_sizes.astype(int),
        )
        return to_binary(
            np.hstack(
                [
                    find_nearest_centres(subvectors, codebook[:size])[0]
                    for subvectors, codebook, size in subspaces
                ]
            ).astype(np.uint8)
        )

    def decode(self, codes: ArrowColumn) -> np.ndarray:
        slices, _, subvector_dim = self.codewords.shape
        return self.codewords[np.arange(slices), to_byte_matrix(codes, slices)].reshape(
            -1, slices * subvector_dim
        )


@dataclass(frozen=True, eq=False)
class RotatedCodec(Codec):
    """Product quantization applied after an orthogonal ``rotation``; see ``rotation.train_rotated_codec``."""

    rotation: np.ndarray
    codewords: np.ndarray
    book_sizes: np.ndarray

    @classmethod
    def of(cls, rotation: np.ndarray, product_codec: ProductCodec) -> RotatedCodec:
        return cls(rotation, product_codec.codewords, product_codec.book_sizes)

    @property
    def product(self) -> ProductCodec:
        """The product codec applied to the rotated points."""
        return ProductCodec(self.codewords, self.book_sizes)

    def rotated(self, space: Space, vector: str) -> Column:
        """Return the rotated points for a column of valid vectors."""

        @arrow_udf("array<double>")
        def apply_rotation(vectors: pa.Array) -> pa.Array:
            return to_list_array(rotate(space.points(vectors), self.rotation))

        return apply_rotation(vector)

    def encode(self, points: np.ndarray) -> pa.Array:
        return self.product.encode(rotate(points, self.rotation))

    def decode(self, codes: ArrowColumn) -> np.ndarray:
        return rotate(self.product.decode(codes), self.rotation.T)


@dataclass(frozen=True, eq=False)
class ByteCodec(Codec):
    """Scalar quantization: one byte per element, scaled to the dataset's range in that dimension."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def train(cls, records: DataFrame, space: Space, clip: float = 0.0) -> ByteCodec:
        """Fit the ranges. Excluding the fraction ``clip`` from each tail keeps outliers from reducing precision."""
        point = normalize(col("vector")) if space.ignores_length else col("vector")
        elements = select_indexable_records(records, space).select(
            posexplode(point).alias("position", "element")
        )
        bounds_expr = (
            percentile_approx("element", [clip, 1 - clip])
            if clip
            else F.array(F.min("element"), F.max("element"))
        )
        low, high = np.zeros((2, space.dim))
        for position, bounds in elements.groupBy("position").agg(bounds_expr).collect():
            low[position], high[position] = bounds
        return cls(low, high)

    def encode(self, points: np.ndarray) -> pa.Array:
        ranges = np.where(self.high > self.low, self.high - self.low, np.inf)
        return to_binary(
            np.floor(255 * ((points - self.low) / ranges)).clip(0, 255).astype(np.uint8)
        )

    def decode(self, codes: ArrowColumn) -> np.ndarray:
        return self.low + (to_byte_matrix(codes, len(self.low)) + 0.5) / 255 * (
            self.high - self.low
        )


@dataclass(frozen=True, eq=False)
class SignCodec(Codec):
    """Binary quantization: one bit per element, set if positive. Needs no training; scores are Hamming distances."""

    dim: int
    encodes_queries: ClassVar[bool] = True

    def encode(self, points: np.ndarray) -> pa.Array:
        return to_binary(np.packbits(points > 0, axis=1))

    def decode(self, codes: ArrowColumn) -> np.ndarray:
        num_bits = int(self.dim)
        return np.unpackbits(
            to_byte_matrix(codes, (num_bits + 7) // 8), axis=1, count=num_bits
        ).astype(np.float64)

    def search_space(self, space: Space) -> Space:
        return Space(space.dim, "squared_euclidean", self.decode)


@dataclass(frozen=True, eq=False)
class PrincipalAxes(Codec):
    """PCA: projects mean-centred points onto the dataset's top principal components."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    code_type: ClassVar[str] = "array<double>"
    encodes_queries: ClassVar[bool] = True

    @classmethod
    def train(
        cls, records: DataFrame, space: Space, dimensions: int = 16
    ) -> PrincipalAxes:
        if not 1 <= dimensions <= space.dim:
            raise ValueError(f"Cannot reduce {space.dim} dimensions to {dimensions}")

        def compute_moment_sums(batch: pa.RecordBatch) -> np.ndarray:
            augmented = np.column_stack(
                [space.points(batch["vector"]), np.ones(batch.num_rows)]
            )
            return augmented.T @ augmented

        sums = sum_over_batches(
            select_indexable_records(records, space).select("vector"),
            compute_moment_sums,
            (space.dim + 1, space.dim + 1),
        )
        moments = sums / max(sums[-1, -1], 1)
        mean = moments[-1, :-1]
        variances, axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
        axes = axes.T[::-1][:dimensions]
        signs = np.sign(axes[np.arange(dimensions), np.abs(axes).argmax(axis=1)])
        return cls(
            mean,
            np.ascontiguousarray(axes * signs[:, None]),
            variances[::-1][:dimensions].clip(0),
        )

    def encode(self, points: np.ndarray) -> pa.Array:
        return to_list_array(np.einsum("ij,kj->ik", points - self.mean, self.axes))

    def decode(self, codes: ArrowColumn) -> np.ndarray:
        return self.mean + to_matrix(codes, len(self.axes)) @ self.axes

    def search_space(self, space: Space) -> Space:
        return Space(len(self.axes))


def rotate(points: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    # Avoid matmul: equal points must give bitwise-identical results, and so the same code, regardless of batching.
    return np.einsum("ij,kj->ik", points, np.ascontiguousarray(rotation))


def unpack_code_bytes(code_column: str, num_bytes: int) -> Column:
    """Unpack a binary code into an array of integers from 0 to 255."""

    @arrow_udf("array<int>")
    def unpack_bytes(codes: pa.Array) -> pa.Array:
        return to_list_array(to_byte_matrix(codes, num_bytes).astype(np.int32))

    return unpack_bytes(code_column)

"""Quantized indexes: select candidates using compact codes, then rerank them using the full vectors."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
)

from vecspark.functions.matrices import ArrowColumn, find_nearest_centres, to_list_array
from vecspark.functions.vectors import normalize
from vecspark.indexes.cells import (
    append_by_cell,
    train_cells,
    read_cells,
    build_stored_region_join,
)
from vecspark.indexes.codecs import Codec, ProductCodec
from vecspark.indexes.filtering import Attempts, FilterPlan
from vecspark.indexes.stored import SearchIndex, StoredIndex, select_indexable_records
from vecspark.operators.bucket_search import Search
from vecspark.operators.cells import Cells
from vecspark.operators.lookups import lookup_records
from vecspark.operators.nearest import exact_hits, rerank
from vecspark.operators.regions import Regions
from vecspark.operators.scope import Scope
from vecspark.operators.space import Space
from vecspark.operators.subcells import SUBCELL
from vecspark.plans.buckets import build_in_filter
from vecspark.plans.ranking import top_n_per_group
from vecspark.plans.shared import (
    CheckpointedFrame,
    checkpoint,
    run_concurrently,
    checkpoint_with_metrics,
)
from vecspark.plans.skew import broadcast_or_salted_join
from vecspark.sources.snapshots import STAMP, Draft

_FULL_VECTOR_COLUMN = "_full_vector"

# Takes a DataFrame with ``record_id`` and returns one with each record's full ``vector``.
VectorFetcher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, kw_only=True)
class Residuals(Space):
    """Valid vectors as residuals from their cell's centroid. Residuals are small, so they quantize with less error."""

    cells: Cells

    @classmethod
    def within(cls, cells: Cells, space: Space) -> Residuals:
        return cls(space.dim, space.measure, cells=cells)

    def points(self, column: ArrowColumn) -> np.ndarray:
        points = Space.points(self, column)
        return (
            points
            - self.cells.centres[
                find_nearest_centres(points, self.cells.centres)[0].ravel()
            ]
        )

    def from_centre(self, vector_col: str, cell_col: str) -> Column:
        """Return a vector's residual from the centroid of the given cell."""

        @arrow_udf("array<double>")
        def compute_residual(vectors: pa.Array, labels: pa.Array) -> pa.Array:
            centroids = self.cells.centres[
                np.searchsorted(self.cells.labels, labels.to_numpy())
            ]
            return to_list_array(Space.points(self, vectors) - centroids)

        return compute_residual(vector_col, cell_col)


class _BaseCodeIndex(StoredIndex):
    """Base class for indexes that store a codec model and one code per record."""

    @cached_property
    def codec(self) -> Codec:
        return Codec.from_frame(self.snapshot.read("model"))

    def codes(self) -> DataFrame:
        """Return each ``record_id`` with its ``code``."""
        return (
            self.snapshot.unmarked("records")
            .drop(STAMP)
            .withColumnRenamed("vector", "code")
        )

    def shortlist(
        self,
        queries: DataFrame,
        size: int,
        probe_cells: int = 8,
        scope: Scope = Scope(),
    ) -> DataFrame:
        """Return each query's top ``size`` records in ``scope`` by code score, with ``cell`` if the index has cells."""
        return self._best_among(
            self.snapshot.unmarked("records"), queries, size, probe_cells, scope
        )

    def _best_among(
        self,
        codes: DataFrame,
        queries: DataFrame,
        size: int,
        probe_cells: int,
        scope: Scope,
    ) -> DataFrame:
        queries, codes = Search(self.space, scope).prepare(queries, codes, size)
        if "cells" not in self.snapshot.tables:
            search = self.codec.search(Search(self.space, scope))
            return search.ranked(
                exact_hits(search, self._comparable(queries, self.space), codes, size),
                size,
            )
        cells = read_cells(self.snapshot, self.space)
        residual_space = Space(self.space.dim)
        probes = Regions.single(self.space, cells).nearest_visits(
            queries, probe_cells, min_records=size
        )
        residual = Residuals.within(cells, self.space).from_centre(
            "query_vector", "cell"
        )
        probes = self._comparable(
            probes.withColumn("query_vector", residual), residual_space
        )
        search = self.codec.search(Search(residual_space, scope, carry=("cell",)))
        return search.ranked(
            build_stored_region_join(self.snapshot, search, cells, codes).search_cells(
                probes
            ),
            size,
        )

    def _holders_of_best_codes(
        self,
        queries: DataFrame,
        attach_vectors: VectorFetcher,
        max_duplicates: int,
        size: int,
        probe_cells: int,
        scope: Scope = Scope(),
    ) -> DataFrame:
        """Return the records that have one of a query's top ``size`` distinct codes.

        Only the first ``max_duplicates`` records with identical vectors are kept. ``attach_vectors`` adds the full
        vectors to stored rows. Records that differ in a filter column are treated as having different codes.
        """
        stored = self.snapshot.unmarked("records")
        cell_cols = ["cell"] if "cells" in self.snapshot.tables else []
        dedup_keys = [*cell_cols, "vector", *scope.record_columns]
        distinct_codes = top_n_per_group(
            stored.drop(_FULL_VECTOR_COLUMN), dedup_keys, ["record_id"], 1
        ).drop("rank")
        cell_metrics = {"cells": collect_set("cell")} if cell_cols else {}
        top_codes = checkpoint_with_metrics(
            self._best_among(distinct_codes, queries, size, probe_cells, scope),
            **cell_metrics,
        )
        candidates = (
            stored.filter(_in_shortlist_cells(top_codes)) if cell_cols else stored
        ).withColumn("_alike", struct(*dedup_keys))
        code_hits = lookup_records(
            top_codes, candidates.select("record_id", "_alike"), ["record_id"]
        )
        code_hits = checkpoint_with_metrics(
            code_hits.select("query_id", "score", "_alike")
        )
        matches = broadcast_or_salted_join(
            candidates,
            checkpoint_with_metrics(code_hits.frame.select("_alike").distinct()),
            ["_alike"],
        )
        matches = Search(self.space).without_spare_copies(
            attach_vectors(matches), max_duplicates, "_alike"
        )
        matches = checkpoint(matches.select("record_id", *cell_cols, "_alike"))
        return broadcast_or_salted_join(matches, code_hits, ["_alike"]).drop("_alike")

    def _comparable(self, queries: DataFrame, space: Space) -> DataFrame:
        if not self.codec.encodes_queries:
            return queries
        return queries.withColumn(
            "query_vector", self.codec.encoded(space, "query_vector")
        )


class CodeIndex(_BaseCodeIndex):
    """An index of the codes produced by any codec. Full vectors are not stored in the index."""

    @classmethod
    def build(
        cls,
        records: DataFrame,
        space: Space,
        path: str,
        codec: Codec,
        cells: Cells | None = None,
        keep_errors: bool = False,
    ) -> CodeIndex:
        """Encode the valid records, also storing each code's ``squared_error`` if ``keep_errors`` is set.

        If ``cells`` is given, the codes are stored by cell so that searches read only the probed cells, and
        the codec must have been trained in the space ``Residuals.within(cells, space)``.
        """
        draft = cls._start(records.sparkSession, path, space)
        write_codes = partial(
            _append_codes, draft, records, space, codec, cells, keep_errors
        )
        run_concurrently(
            draft.spark,
            [write_codes, partial(draft.replace, "model", codec.to_frame(draft.spark))],
        )
        return cls(draft.publish())

    def search(
        self,
        queries: DataFrame,
        k: int,
        records: DataFrame | VectorFetcher,
        shortlist: int = 100,
        probe_cells: int = 8,
        skip_copies: bool = False,
    ) -> DataFrame:
        """Rerank each shortlist by the full vectors in ``records`` and return the top ``k`` with their ``code_score``.

        ``records`` may be a function that fetches vectors for a DataFrame of ids, which avoids a full scan.
        With ``skip_copies``, a shortlist of mostly duplicate codes is rebuilt from distinct codes, so that duplicates
        do not displace other hits. This works best when different vectors rarely share a code.
        """

        def fetch_vectors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
            if isinstance(records, DataFrame):
                return df, records.select("record_id", "vector")
            df = checkpoint(df)
            return df, records(df.select("record_id")).select("record_id", "vector")

        def attach_vectors(codes: DataFrame) -> DataFrame:
            codes, vectors = fetch_vectors(codes.drop("vector"))
            return codes.join(vectors, "record_id")

        size = max(k, shortlist)
        candidates = self.shortlist(queries, size, probe_cells)
        if skip_copies:
            flagged = checkpoint_with_metrics(
                candidates.select("*", _has_many_ties(size)),
                crowded=count_if("crowded"),
            )
            candidates = flagged.frame.filter("NOT crowded").drop("rank", "crowded")
            if flagged.metrics["crowded"]:
                queries_with_ties = queries.join(
                    flagged.frame.filter("crowded"), "query_id", "left_semi"
                )
                candidates = candidates.unionByName(
                    self._holders_of_best_codes(
                        queries_with_ties, attach_vectors, k, size, probe_cells
                    )
                )
        candidates, vectors = fetch_vectors(
            candidates.withColumnRenamed("score", "code_score")
        )
        return rerank(candidates, queries, vectors, self.space, k, ["code_score"])

    def estimate(self, queries: DataFrame, k: int) -> DataFrame:
        """Search using only the codes and return each hit's ``code``. Requires an index without cells.

        The score is the squared distance from the uncompressed query point to the point that the code represents.
        """
        if "cells" in self.snapshot.tables or self.codec.encodes_queries:
            raise ValueError(
                "Only codes that stand for whole points give estimates of their distances"
            )
        queries = queries.filter(self.space.usable("query_vector"))
        if self.space.ignores_length:
            queries = queries.withColumn("query_vector", normalize(col("query_vector")))
        search = self.codec.search(
            Search(Space(self.space.dim, "squared_euclidean"), carry=("vector",))
        )
        hits = exact_hits(search, queries, self.snapshot.read("records"), k)
        return search.ranked(hits, k).withColumnRenamed("vector", "code")


class CompressedIndex(_BaseCodeIndex, SearchIndex):
    """Product quantization codes stored by trained cell, with the full vectors in a column read only for reranking."""

    @classmethod
    def build(
        cls,
        records: DataFrame,
        space: Space,
        path: str,
        code_bytes: int = 16,
        cells: int | None = None,
    ) -> CompressedIndex:
        """Build the index. The code size in bytes is the greatest common divisor of the dimension and ``code_bytes``."""
        trained_cells = train_cells(records, space, cells)
        draft = cls._start(records.sparkSession, path, space)
        num_subvectors = math.gcd(space.dim, code_bytes)
        codec = ProductCodec.train(
            records,
            Residuals.within(trained_cells, space),
            num_subvectors,
            tolerance=0.1,
        )
        draft.replace("model", codec.to_frame(draft.spark))
        draft.properties["cells"] = len(trained_cells.labels)
        cls(draft)._store(records, codec, trained_cells)
        return cls(draft.publish())

    def records(self) -> DataFrame:
        return self._stored().drop("cell", "distance", SUBCELL)

    def search(
        self,
        queries: DataFrame,
        k: int,
        scope: Scope = Scope(),
        shortlist_per_hit: int = 5,
        probe_cells: int = 8,
        plan: FilterPlan | None = None,
    ) -> DataFrame:
        """Return each query's top ``k`` records in ``scope``, shortlisted by code and reranked by full vector.

        Filters are applied within the cells, and full vectors are read only from the cells of shortlisted records.
        A shortlist of mostly duplicate codes is rebuilt from distinct codes, so that duplicates do not displace
        other hits.
        """

        def run_attempt(
            pending_queries: DataFrame, limit: int, effort: int
        ) -> DataFrame:
            shortlist_args = (
                max(limit, shortlist_per_hit * k),
                effort * probe_cells,
                scope,
            )
            flagged = self.shortlist(pending_queries, *shortlist_args).select(
                "query_id", "record_id", "cell", _has_many_ties(shortlist_args[0])
            )
            shortlist = checkpoint_with_metrics(
                flagged, cells=collect_set("cell"), crowded=count_if("crowded")
            )
            if shortlist.metrics["crowded"]:
                queries_with_ties = pending_queries.join(
                    shortlist.frame.filter("crowded"), "query_id", "left_semi"
                )
                deduplicated = self._holders_of_best_codes(
                    queries_with_ties, _restore_full_vectors, limit, *shortlist_args
                ).drop("score")
                unflagged = shortlist.frame.filter("NOT crowded").drop("crowded")
                shortlist = checkpoint_with_metrics(
                    unflagged.unionByName(deduplicated), cells=collect_set("cell")
                )
            cell_records = self._stored().filter(_in_shortlist_cells(shortlist))
            return rerank(
                shortlist.frame,
                pending_queries,
                cell_records.select("record_id", "vector"),
                self.space,
                limit,
            )

        return self._in_scope(
            queries,
            k,
            scope,
            Attempts(run_attempt, self._cell_count / probe_cells),
            plan,
        )

    @property
    def _cell_count(self) -> int:
        return self.snapshot.properties["cells"]

    @property
    def _table(self) -> str:
        """The records table name. An index built without training data has no cells or codes, so searches are exact."""
        return "records" if self._cell_count else "unindexed"

    def _stored(self) -> DataFrame:
        return _restore_full_vectors(self.snapshot.unmarked(self._table)).drop(STAMP)

    def _add(self, records: DataFrame) -> None:
        self._store(records, self.codec, read_cells(self.snapshot, self.space))

    def _delete(self, ids: DataFrame) -> None:
        self.snapshot.mark(self._table, ids, self.snapshot.version)

    def _rewrite(self) -> None:
        live_records = self.records()
        self.snapshot.drop("records", "unindexed", "subcells")
        self._store(
            live_records, self.codec, read_cells(self.snapshot, self.space).emptied()
        )

    def _store(self, records: DataFrame, codec: Codec, cells: Cells) -> None:
        assigned = Regions.single(self.space, cells).assign(
            records.filter(self.space.usable("vector"))
        )
        code = (
            codec.encoded(Residuals.within(cells, self.space), "vector")
            if self._cell_count
            else lit(b"")
        )
        encoded = assigned.withColumn(_FULL_VECTOR_COLUMN, col("vector")).withColumn(
            "vector", code
        )
        append_by_cell(
            self.snapshot,
            cells,
            checkpoint_with_metrics(encoded),
            codec.search_space(Space(self.space.dim)),
        )


def _restore_full_vectors(stored: DataFrame) -> DataFrame:
    return stored.withColumn("vector", col(_FULL_VECTOR_COLUMN)).drop(
        _FULL_VECTOR_COLUMN
    )


def _has_many_ties(size: int) -> Column:
    """Flag all rows of a full shortlist with fewer than ``size / 2`` distinct scores. Duplicate codes always tie."""
    query_window = Window.partitionBy("query_id")
    has_few_distinct_scores = 2 * F.size(collect_set("score").over(query_window)) < size
    return (has_few_distinct_scores & (count("*").over(query_window) == size)).alias(
        "crowded"
    )


def _in_shortlist_cells(shortlist: CheckpointedFrame) -> Column:
    return build_in_filter("cell", pa.array(shortlist.metrics["cells"], pa.int64()))


def _append_codes(
    draft: Draft,
    records: DataFrame,
    space: Space,
    codec: Codec,
    cells: Cells | None,
    keep_errors: bool = False,
) -> None:
    codes = select_indexable_records(records, space)
    if cells is not None:
        codes = Regions.single(space, cells).assign(codes)
        space = Residuals.within(cells, space)
    codes = codes.withColumn("vector", codec.encoded_with_error(space, "vector"))
    if keep_errors:
        codes = codes.withColumn("squared_error", col("vector.squared_error"))
    codes = codes.withColumn("vector", col("vector.code"))
    if cells is None:
        draft.append("records", codes)
    else:
        append_by_cell(
            draft,
            cells,
            checkpoint_with_metrics(codes),
            codec.search_space(Space(space.dim)),
        )

"""Voronoi cell geometry: assigning points to centroids and selecting the cells a search must probe."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from vecspark.functions.matrices import (
    augment_sources,
    augment_targets,
    group_by_proximity,
    find_nearest_centres,
    iter_row_blocks,
    find_nonzero,
    add_error_margin,
)

# Maximum elements in a centroid matrix. Every executor holds the centroids; this also bounds all per-cell tables.
MAX_CENTROID_ELEMENTS = 1 << 21

# Training sample size per cell when cells are only used to distribute work.
SAMPLES_PER_CELL = 16

# Approximate number of proximity groups used to order cells by locality.
_MAX_ALIGNED_GROUPS = 1024

# Parallel arrays of point row indices and cell labels.
Probes = tuple[np.ndarray, np.ndarray]


def max_cells(dim: int) -> int:
    return max(1, MAX_CENTROID_ELEMENTS // dim)


@dataclass(frozen=True, eq=False)
class Cells:
    """Voronoi cells defined by centroids with ascending labels. Sizes and radii are populated by ``measured``."""

    centres: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray | None = None
    radii: np.ndarray | None = None

    @classmethod
    def around(cls, centres: np.ndarray) -> Cells:
        return cls(centres, np.arange(len(centres)))

    def emptied(self, labels: np.ndarray | None = None) -> Cells:
        """Return a copy with sizes and radii unset, or zeroed only for ``labels`` if given."""
        if labels is None:
            return Cells(self.centres, self.labels)
        keep_mask = ~np.isin(self.labels, labels)
        return replace(self, sizes=self.sizes * keep_mask, radii=self.radii * keep_mask)

    def measured(
        self,
        records: DataFrame,
        cell_column: str = "cell",
        distance_column: str = "distance",
    ) -> Cells:
        """Return a copy with sizes and radii updated to include the assigned records."""
        stats_df = records.groupBy(cell_column).agg(
            count("*").alias("size"), F.max(distance_column).alias("radius")
        )
        stats = stats_df.toArrow().drop_null()
        indices = np.searchsorted(self.labels, stats[cell_column].to_numpy())
        sizes = (
            np.zeros(len(self.labels), np.int64)
            if self.sizes is None
            else self.sizes.copy()
        )
        radii = np.zeros(len(self.labels)) if self.radii is None else self.radii.copy()
        sizes[indices] += stats["size"].to_numpy()
        radii[indices] = np.maximum(radii[indices], stats["radius"].to_numpy())
        return replace(self, sizes=sizes, radii=radii)

    def lined_up(self) -> np.ndarray:
        """Return the approximate fraction of records preceding each cell in a locality-preserving order."""
        ones = np.ones(len(self.labels))
        order = np.concatenate(
            group_by_proximity(self.centres, ones, len(ones) // _MAX_ALIGNED_GROUPS)
        )
        sizes = (ones if self.sizes is None else self.sizes)[order]
        fractions = np.empty(len(ones))
        fractions[order] = (np.cumsum(sizes) - sizes) / max(1, sizes.sum())
        return fractions

    def nearest(
        self, points: np.ndarray, num_cells: int, min_records: int = 0
    ) -> np.ndarray:
        """Return a mask of each point's ``num_cells`` nearest cells, extended until they contain ``min_records``."""
        cells_needed = (
            np.searchsorted(np.cumsum(np.sort(self.sizes)), min_records) + 1
            if min_records
            else 0
        )
        order, _ = find_nearest_centres(
            points, self.centres, max(num_cells, cells_needed)
        )
        selected = np.arange(order.shape[1]) < num_cells
        if min_records:
            selected = selected | (
                np.cumsum(self.sizes[order], axis=1) - self.sizes[order] < min_records
            )
        mask = np.zeros((len(points), len(self.centres)), bool)
        np.put_along_axis(mask, order, selected, axis=1)
        return mask

    def within_reach(self, points: np.ndarray, search_radii: np.ndarray) -> np.ndarray:
        """Return a mask of the cells that may contain a record within each point's search radius.

        Pruning uses two bounds: a cell lies within its own radius, and entirely beyond the hyperplane that bisects
        its centroid and the point's nearest centroid.
        """
        sources = augment_sources(points)
        targets = augment_targets(self.centres)
        sq_dists = sources @ targets.T
        min_sq_dists = sq_dists.min(axis=1)
        nearest_sources = augment_sources(self.centres[sq_dists.argmin(axis=1)])
        coarse_limit = (
            np.sqrt(add_error_margin(min_sq_dists, sources)) + 2 * search_radii
        ) ** 2
        margin = add_error_margin(4 * coarse_limit, sources) - 4 * coarse_limit
        rows, cells = find_nonzero(sq_dists <= (coarse_limit + margin)[:, None])
        centre_dists = np.sqrt(
            (nearest_sources @ targets.T)[rows, cells] + margin[rows]
        )
        limit = min_sq_dists[rows] + 2 * search_radii[rows] * centre_dists
        if self.radii is not None:
            limit = np.minimum(limit, (search_radii[rows] + self.radii[cells]) ** 2)
        mask = np.zeros(sq_dists.shape, bool)
        mask[rows, cells] = sq_dists[rows, cells] <= limit + margin[rows]
        return mask

    def next_visits(
        self,
        points: np.ndarray,
        search_radii: np.ndarray,
        num_probed: int,
        probe_limit: int,
        cells_per_block: int,
    ) -> Probes:
        """Return the probes for the next pass, excluding each point's ``num_probed`` nearest cells.

        A point probes the cells within its search radius, or its ``probe_limit`` nearest if the radius is unbounded.
        When pruning is ineffective, one probe of a whole block of ``cells_per_block`` cells is cheaper than probing
        a third of them individually. Block b has the label -1 - b. No cell is probed twice.
        """
        bounded = np.isfinite(search_radii)
        probed = self.nearest(points, num_probed)
        selected = np.ones(probed.shape, bool)
        selected[bounded] = self.within_reach(points[bounded], search_radii[bounded])
        if probe_limit < len(self.centres):
            selected[~bounded] = self.nearest(points[~bounded], probe_limit)
        selected &= ~probed
        if cells_per_block == 1:
            return self.visits(selected)
        starts = np.arange(0, len(self.centres), cells_per_block)
        block_mask = np.add.reduceat(selected, starts, axis=1, dtype=np.int32) > max(
            1, cells_per_block // 3
        )
        block_mask &= (
            ~np.logical_or.reduceat(probed, starts, axis=1)
            & (bounded | (probe_limit >= len(self.centres)))[:, None]
        )
        rows, labels = self.visits(
            selected
            & ~np.repeat(block_mask, cells_per_block, axis=1)[:, : len(self.centres)]
        )
        block_rows, block_indices = find_nonzero(block_mask)
        return np.append(rows, block_rows), np.append(labels, -1 - block_indices)

    def visits(self, mask: np.ndarray) -> Probes:
        """Convert a mask to probes, skipping cells known to be empty."""
        rows, cell_indices = find_nonzero(
            mask if self.sizes is None else mask & (self.sizes > 0)
        )
        return rows, self.labels[cell_indices]


# Selects probes given the cells, the points and each point's cost bound.
ProbeSelector = Callable[[Cells, np.ndarray, np.ndarray], Probes]


def collect_probes(
    groups: Iterable[tuple[Cells, np.ndarray]],
    points: np.ndarray,
    bounds: np.ndarray,
    select_probes: ProbeSelector,
) -> Probes:
    """Return the probes for a batch in row order, where each group of rows has its own cells."""
    probes = [np.empty((2, 0), np.int64)]
    for cells, group_rows in groups:
        for block in iter_row_blocks(len(group_rows), len(cells.labels)):
            rows, labels = select_probes(
                cells, points[group_rows[block]], bounds[group_rows[block]]
            )
            probes.append((group_rows[block][rows], labels))
    rows, labels = np.hstack(probes)
    order = np.argsort(rows, kind="stable")
    return rows[order], labels[order]

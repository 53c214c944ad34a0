"""Split texts into segments so that identical byte windows map to segments with the same key.

A window's *anchor* is its minimizer (Roberts et al. 2004): the fixed-length substring with the smallest hash. It
depends only on the window's contents. Adjacent windows usually share an anchor, so one segment covers many windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from vecspark.llm.batches import splitmix64, ranges, run_offsets

# Cap the windows per segment, since periodic text can repeat the same key indefinitely.
MAX_SEGMENT_WINDOWS = 512

_STRIP_WINDOWS = 1 << 16
_BASE = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Runs of ``windows`` consecutive windows, starting at byte offset ``start`` of the text at index ``text``.

    A segment is ``periodic`` if its anchor occurs in it more than once. Only these can contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    periodic: np.ndarray


class AnchorSelector:
    def __init__(self, window_bytes: int, anchor_bytes: int) -> None:
        self._window = window_bytes
        self._anchor = anchor_bytes
        size = _STRIP_WINDOWS + window_bytes
        self._powers = np.cumprod(np.full(size, _BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        )
        self._places = np.arange(size, dtype=np.uint64)
        self._place_mask = np.uint64((1 << size.bit_length()) - 1)

    def segments(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Segments]:
        """Yield segments that cover every window of the texts exactly once, one chunk of bytes at a time."""
        # Valid window starts begin at each text's offset and stop where a window would cross the end of the text.
        boundaries = np.sort(np.concatenate([offsets, offsets - self._window + 1]))
        for chunk_start in range(0, len(data) - self._window + 1, _STRIP_WINDOWS):
            hashes, anchors = self._anchors(
                data[chunk_start : chunk_start + _STRIP_WINDOWS + self._window - 1]
            )
            local_boundaries = (
                boundaries[
                    slice(
                        *np.searchsorted(
                            boundaries, [chunk_start, chunk_start + len(anchors)]
                        )
                    )
                ]
                - chunk_start
            )
            splits = np.union1d(run_offsets(anchors), local_boundaries)
            starts = chunk_start + splits[:-1]
            keys = hashes[anchors[splits[:-1]] & self._place_mask].view(np.int64)
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            is_within_text = starts + self._window <= offsets[text_indices + 1]

            run_bounds = run_offsets(keys, text_indices, is_within_text)
            run_starts = run_bounds[:-1]
            run_windows = np.diff(splits[run_bounds])
            segment_counts = (
                -(-run_windows // MAX_SEGMENT_WINDOWS) * is_within_text[run_starts]
            )
            run_indices = np.repeat(np.arange(len(run_starts)), segment_counts)
            window_offsets = (
                ranges(0 * segment_counts, segment_counts) * MAX_SEGMENT_WINDOWS
            )
            segment_text_indices = text_indices[run_starts[run_indices]]
            segment_starts = (
                starts[run_starts[run_indices]]
                - offsets[segment_text_indices]
                + window_offsets
            )
            segment_windows = np.minimum(
                run_windows[run_indices] - window_offsets, MAX_SEGMENT_WINDOWS
            )
            yield Segments(
                segment_text_indices,
                segment_starts,
                segment_windows,
                keys[run_starts[run_indices]],
                np.diff(run_bounds)[run_indices] > 1,
            )

    def _anchors(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rolling hash at each offset, and each window's minimum hash with its offset in the low bits."""
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * self._powers[: len(chunk)], out=prefix_sums[1:])
        num_hashes = len(chunk) - self._anchor + 1
        hashes = splitmix64(
            (prefix_sums[self._anchor :] - prefix_sums[:num_hashes])
            * self._inverse_powers[:num_hashes]
        )
        minimizers = hashes & ~self._place_mask | self._places[:num_hashes]
        span = 1
        hashes_per_window = self._window - self._anchor + 1
        while span < hashes_per_window:
            step = min(span, hashes_per_window - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        return hashes, minimizers

"""Select content-defined anchors, so identical windows get the same anchor at any position.

A gram is a short sequence of symbols. A window's minimiser is its lowest-ranked gram, with ties
going to the leftmost (Roberts et al., 2004). Adjacent windows usually share a minimiser.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from tripmart.llm.arrays import is_run_start

# A gram is common if it occurs at least this many times in the sample.
COMMON_GRAM_THRESHOLD = 8
_SLOT_BITS = 20
_WINDOW_BATCH_SIZE = 1 << 15
_SPAN_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Stretches:
    """Spans of consecutive windows sharing a minimiser: text index, bounds and minimiser offset."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def __getitem__(self, index) -> "Stretches":
        return Stretches(
            self.text[index], self.start[index], self.end[index], self.anchor[index]
        )


class Minimisers:
    """Selects minimisers by ranking grams by hash, with common grams last.

    A phrase shared by a third of all documents would cause skew by sending their windows to one
    bucket. Ranked last, it anchors only windows that contain no rarer gram. Those fall inside
    shared passages, which each task deduplicates locally. The ranking affects only a window's
    bucket, never whether it is found.
    """

    def __init__(self, window_size: int, gram_size: int, sample_hashes: np.ndarray):
        self.window = window_size
        self.gram = gram_size
        unique_hashes, counts = np.unique(sample_hashes, return_counts=True)
        self._common = np.zeros(1 << _SLOT_BITS, bool)
        self._common[
            unique_hashes[counts >= COMMON_GRAM_THRESHOLD] >> np.uint64(64 - _SLOT_BITS)
        ] = True

    def stretches(
        self,
        get_hashes: Callable[[slice], np.ndarray],
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[Stretches]:
        """Yield bounded batches of spans covering every window of the texts.

        ``starts`` and ``ends`` are the text boundaries. ``get_hashes`` returns the 64-bit hashes of
        the grams starting at a slice of positions.
        """
        text_indices = np.flatnonzero(ends - starts >= self.window)
        if not len(text_indices):
            return
        first_window = starts[text_indices]
        stop_window = ends[text_indices] - self.window + 1
        changes, anchors = self._changes(get_hashes, stop_window[-1])

        boundaries = np.sort(np.concatenate([changes, first_window, stop_window]))
        boundaries = boundaries[is_run_start(boundaries)]
        for offset in range(0, len(boundaries) - 1, _SPAN_BATCH_SIZE):
            batch = boundaries[offset : offset + _SPAN_BATCH_SIZE + 1]
            start = batch[:-1]
            end = batch[1:] + self.window - 1
            containing_text = np.searchsorted(first_window, start, "right") - 1
            anchor = anchors[np.searchsorted(changes, start, "right") - 1]
            in_bounds = (containing_text >= 0) & (start < stop_window[containing_text])
            if in_bounds.any():
                yield Stretches(text_indices[containing_text], start, end, anchor)[
                    in_bounds
                ]

    def _changes(
        self, get_hashes: Callable, num_windows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows where the minimiser changes and each new minimiser's position."""
        grams_per_window = self.window - self.gram + 1
        changes, anchors = [], []
        for offset in range(0, num_windows, _WINDOW_BATCH_SIZE):
            hashes = get_hashes(
                slice(
                    offset,
                    min(offset + _WINDOW_BATCH_SIZE, num_windows)
                    + grams_per_window
                    - 1,
                )
            )
            rank = (hashes >> np.uint64(34)).view(np.int64)
            rank |= self._common[rank >> 30 - _SLOT_BITS].astype(np.int64) << 30
            minima = _sliding_minimum(
                rank << 32 | np.arange(len(rank)), grams_per_window
            )
            changed = np.flatnonzero(is_run_start(minima))
            changes.append(offset + changed)
            anchors.append(offset + (minima[changed] & 0xFFFFFFFF))
        changes = np.concatenate(changes)
        anchors = np.concatenate(anchors)
        is_new_anchor = is_run_start(anchors)
        return changes[is_new_anchor], anchors[is_new_anchor]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values

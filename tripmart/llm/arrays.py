"""Array steps that run inside tasks."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where pieces of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + size - 1`` of every range, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For pieces laid end to end, the piece that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it. The first row does."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def find_runs(values: np.ndarray) -> list[tuple[int, int, int]]:
    """The value, start and end of every run of equal values."""
    starts = np.flatnonzero(is_run_start(values))
    return list(
        zip(
            values[starts].tolist(),
            starts.tolist(),
            [*starts[1:].tolist(), len(values)],
        )
    )


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest stretches of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as sorted spans that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def slice_by_size(sizes: np.ndarray, target: int) -> list[slice]:
    """Cut a row of items into slices that exceed ``target`` in size by at most their last item."""
    return [
        slice(start, end)
        for _, start, end in find_runs(sizes_to_offsets(sizes)[:-1] // target)
    ]

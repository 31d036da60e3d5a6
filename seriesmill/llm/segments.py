"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class _Segment(NamedTuple):
    start: int
    stop: int
    # Cumulative score before the segment and at its end.
    low: float
    high: float
    # Index of the nearest preceding segment with a smaller `low`, or -1.
    anchor: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, exclusive end, score) for the highest-scoring segment and, recursively, those on either side.

    Only positive scores can begin or end a segment, so all other positions are skipped.
    """
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    positive_indices = np.flatnonzero(scores > 0)
    segments: list[_Segment] = []
    for start, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        stop, anchor = start + 1, len(segments) - 1
        while anchor >= 0:
            previous = segments[anchor]
            if previous.low < low:
                if previous.high >= high:
                    break
                start, low = previous.start, previous.low
                del segments[anchor:]
            anchor = previous.anchor
        segments.append(_Segment(start, stop, low, high, anchor))
    return [
        (segment.start, segment.stop, segment.high - segment.low)
        for segment in segments
    ]

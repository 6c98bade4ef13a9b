"""Downsample series to the fewest points needed to reconstruct them by linear interpolation."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Preserves the tolerance guarantee despite floating-point error in downstream interpolation.
_TOLERANCE_SAFETY_FACTOR = 1 - 1e-9
_INITIAL_LOOKAHEAD = 64


def simplify_series(
    df: DataFrame, key: Sequence[str], time: str, value: str, tolerance: float
) -> DataFrame:
    """Keep the fewest rows per key that interpolate every value within a relative ``tolerance``.

    The first and last rows are always kept. Pass a resampled series without nulls: each key is
    processed in a single task, and resampling bounds its size by time range instead of tick count.
    """

    def simplify_group(series: pa.Table) -> pa.Table:
        series = series.sort_by(time)
        times = series[time].to_numpy()
        values = series[value].to_numpy()
        return series.take(
            simplify_polyline(times, values, tolerance * _TOLERANCE_SAFETY_FACTOR)
        )

    micros_df = df.withColumn(time, unix_micros(time))
    simplified_df = micros_df.groupBy(*key).applyInArrow(
        simplify_group, micros_df.schema
    )
    return simplified_df.withColumn(time, timestamp_micros(time))


def simplify_polyline(
    times: Sequence[int], values: Sequence[float], tolerance: float
) -> list[int]:
    """Return the vertex indices of a minimal polyline within ``tolerance`` (Imai and Iri, 1988).

    Uses breadth-first search, visiting each frontier in descending index order. Every point that
    a segment spans narrows its range of admissible slopes. The two blocking points that make the
    range empty for one start usually block earlier starts too. Those starts need no scan, so a
    long flat run takes linear time.
    """
    times = np.asarray(times)
    values = np.asarray(values, float)
    max_errors = np.abs(values) * tolerance
    last_index = len(times) - 1
    bounds = values - max_errors, values + max_errors
    predecessors = np.full(last_index + 1, -1)
    predecessors[0], frontier = 0, [0]
    while predecessors[last_index] < 0:
        # Invariant: every point from `visited_from` up to the blockers has been visited.
        next_frontier = []
        blockers = None
        visited_from = last_index
        for start in sorted(frontier, reverse=True):
            is_blocked = blockers and _is_blocked(
                times, values, bounds, start, blockers
            )
            if is_blocked and predecessors[start : visited_from + 1].min() >= 0:
                visited_from = start
                continue
            ends, blockers = _admissible_ends(times, values, bounds, start)
            ends = ends[predecessors[ends] < 0]
            predecessors[ends], visited_from = start, max(blockers or [last_index])
            next_frontier += ends.tolist()
            if predecessors[last_index] >= 0:
                break
        frontier = next_frontier
    path = [last_index]
    while path[-1] > 0:
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


def _admissible_ends(
    times: np.ndarray, values: np.ndarray, bounds: Sequence[np.ndarray], start: int
) -> tuple[np.ndarray, tuple[int, int] | None]:
    """Return the valid end indices for a segment from ``start``, and the blocking pair, if any."""
    lookahead = _INITIAL_LOOKAHEAD
    while True:
        window = slice(start + 1, start + 1 + lookahead)
        time_deltas = times[window] - times[start]
        slopes, lower_slopes, upper_slopes = (
            (y[window] - values[start]) / time_deltas for y in (values, *bounds)
        )
        min_slopes = np.maximum.accumulate(lower_slopes)
        max_slopes = np.minimum.accumulate(upper_slopes)
        ends = window.start + np.flatnonzero(
            (min_slopes <= slopes) & (slopes <= max_slopes)
        )
        if min_slopes[-1] > max_slopes[-1]:
            cutoff = (min_slopes > max_slopes).argmax() + 1
            lower_offset = lower_slopes[:cutoff].argmax()
            upper_offset = upper_slopes[:cutoff].argmin()
            return ends, (window.start + lower_offset, window.start + upper_offset)
        if window.stop >= len(times):
            return ends, None
        lookahead *= 8


def _is_blocked(
    times: np.ndarray,
    values: np.ndarray,
    bounds: Sequence[np.ndarray],
    start: int,
    blockers: tuple[int, int],
) -> bool:
    """Return whether no segment from ``start`` can satisfy the bounds at both blocking points."""
    min_slope, max_slope = (
        (bound[index] - values[start]) / (times[index] - times[start])
        for bound, index in zip(bounds, blockers)
    )
    return min_slope > max_slope

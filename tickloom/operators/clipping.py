"""Sigma clipping: iteratively remove outliers until convergence, then average the inliers."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    sqrt,
    stddev,
    struct,
    transform,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from tickloom.functions.binding import bind_once
from tickloom.functions.prices import safe_divide
from tickloom.sources.scratch import materialise

MAX_VALUES_IN_ROW = 10_000
# Prevents floating-point error from dropping a value that lies exactly on the threshold.
_THRESHOLD_SLACK_FACTOR = 1 + 1e-12
_SUM_TYPE = "decimal(28,8)"


def compute_clipped_means(
    df: DataFrame,
    key: Sequence[str],
    value_column: str,
    sigmas: float = 3.0,
    max_values_in_row: int = MAX_VALUES_IN_ROW,
) -> DataFrame:
    """Return ``value_count``, ``kept_count``, ``rounds`` and the sigma-clipped ``mean`` per key.

    Each iteration drops the remaining values more than ``sigmas`` sample standard deviations from
    the mean; ``rounds`` counts the iterations that dropped a value. ``value_column`` holds decimal
    prices, and keys and values must be non-null.

    A single aggregation handles groups that clearly have no outliers. Other groups with at most
    ``max_values_in_row`` values are clipped as an array within one row. Larger groups are never
    collected: each of their iterations is a distributed aggregation.
    """
    if sigmas < 1:
        raise ValueError("below one sigma, every value of a group could be dropped")
    key = list(key)
    values_df = df.select(*key, col(value_column).alias("value"))
    groups_df = materialise(
        values_df.groupBy(*key)
        .agg(
            F.count("*").alias("value_count"),
            *_inlier_aggregates(),
            _may_contain_outliers(sigmas).alias("suspect"),
        )
        .withColumn("rounds", lit(0).cast("long"))
    )
    candidates_df = materialise(groups_df.filter("suspect"))
    is_small = col("value_count") <= max_values_in_row
    result_dfs = [
        groups_df.filter(~col("suspect")),
        _clip_in_row(values_df, candidates_df.filter(is_small), key, sigmas),
        *_clip_distributed(values_df, candidates_df.filter(~is_small), key, sigmas),
    ]
    mean = safe_divide(col("kept_sum"), col("kept_count")).alias("mean")
    return reduce(
        DataFrame.union,
        (
            result_df.select(*key, "value_count", "kept_count", "rounds", mean)
            for result_df in result_dfs
        ),
    )


def _inlier_aggregates() -> list[Column]:
    return [
        F.count("*").alias("kept_count"),
        F.sum("value").alias("kept_sum"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _may_contain_outliers(sigmas: float) -> Column:
    """Return an aggregate flagging groups that may contain outliers, allowing false positives."""
    value = col("value").cast("double")
    mean, count = avg(value), F.count("*")
    max_deviation = greatest(F.max(value) - mean, mean - F.min(value))
    may_exceed_threshold = max_deviation + 1e-9 * F.abs(
        mean
    ) >= 0.999 * sigmas * stddev(value)
    # Samuelson's inequality: no value is over (n - 1) / sqrt(n) standard deviations from the mean.
    can_have_outliers = ((count - 1) / sqrt(count) > sigmas) & (
        F.min("value") < F.max("value")
    )
    return can_have_outliers & may_exceed_threshold


def _decimal_offset(value: Column, min_value: Column) -> Column:
    """Subtract as decimals before casting, to preserve small differences between large prices."""
    return (value - min_value).cast("double")


def _is_inlier(deviation: Column, variance: Column, sigmas: float) -> Column:
    return deviation * deviation <= sigmas**2 * _THRESHOLD_SLACK_FACTOR * zeroifnull(
        variance
    )


def _clip_distributed(
    values_df: DataFrame, groups_df: DataFrame, key: list[str], sigmas: float
) -> Iterator[DataFrame]:
    """Iteratively narrow each group's inlier range, yielding groups as they converge."""
    if groups_df.isEmpty():
        return
    values_df = materialise(values_df.join(groups_df, key, "left_semi"))
    offset = _decimal_offset(col("value"), col("low"))
    group_columns = [*key, "value_count", "rounds"]

    def filter_within_bounds(bounds_df: DataFrame) -> DataFrame:
        return values_df.join(bounds_df, key).filter("value BETWEEN low AND high")

    while not groups_df.isEmpty():
        stats_df = materialise(
            filter_within_bounds(groups_df)
            .groupBy(
                *group_columns, "low", "high", col("kept_count").alias("count_before")
            )
            .agg(avg(offset).alias("centre"), var_samp(offset).alias("variance"))
        )
        clipped_df = materialise(
            filter_within_bounds(stats_df)
            .filter(_is_inlier(offset - col("centre"), col("variance"), sigmas))
            .groupBy(*group_columns, "count_before")
            .agg(*_inlier_aggregates())
        )
        has_converged = col("kept_count") == col("count_before")
        yield clipped_df.filter(has_converged)
        groups_df = clipped_df.filter(~has_converged).withColumn(
            "rounds", col("rounds") + 1
        )


def _clip_in_row(
    values_df: DataFrame, groups_df: DataFrame, key: list[str], sigmas: float
) -> DataFrame:
    """Run all clipping iterations on each group's sorted array of values."""

    def build_state(inliers: Column, rounds: Column, has_converged: Column) -> Column:
        return struct(
            inliers.alias("kept"),
            rounds.alias("rounds"),
            has_converged.alias("settled"),
        )

    def clip_once(state: Column, _: Column) -> Column:
        def update_state(inliers: Column) -> Column:
            has_converged = size(inliers) == size(state.kept)
            return build_state(
                inliers, state.rounds + (~has_converged).cast("long"), has_converged
            )

        next_state = bind_once(_filter_inliers(state.kept, sigmas), update_state)
        return when(state.settled, state).otherwise(next_state)

    # Every iteration except the last drops a value, so one iteration per value is enough.
    initial_state = build_state(col("values"), lit(0).cast("long"), lit(False))
    inlier_sum = aggregate(
        "kept", lit(0).cast(_SUM_TYPE), lambda acc, x: (acc + x).cast(_SUM_TYPE)
    )
    return (
        values_df.join(groups_df.select(*key, "value_count"), key)
        .groupBy(*key, "value_count")
        .agg(sort_array(collect_list("value")).alias("values"))
        .select(
            *key,
            "value_count",
            inline(F.array(aggregate("values", initial_state, clip_once))),
        )
        .withColumns({"kept_count": size("kept"), "kept_sum": inlier_sum})
    )


def _filter_inliers(values: Column, sigmas: float) -> Column:
    """Return the inliers of a sorted array after one clipping iteration."""
    count = size(values)

    def sum_by(array: Column, func: Callable[[Column], Column]) -> Column:
        return aggregate(array, lit(0.0), lambda acc, x: acc + func(x))

    def drop_outliers(offsets: Column, mean: Column) -> Column:
        return bind_once(
            try_divide(sum_by(offsets, lambda offset: (offset - mean) ** 2), count - 1),
            lambda variance: F.filter(
                values,
                lambda _, index: _is_inlier(offsets[index] - mean, variance, sigmas),
            ),
        )

    return bind_once(
        transform(values, lambda value: _decimal_offset(value, values[0])),
        lambda offsets: bind_once(
            sum_by(offsets, lambda offset: offset) / count,
            lambda mean: drop_outliers(offsets, mean),
        ),
    )

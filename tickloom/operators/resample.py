"""Resample irregular ticks into regular time series.

Ticks are first aggregated to one summary per series and bucket, with map-side combining, so a
high-volume series costs no more downstream than a low-volume one. The only window runs over
these summaries, whose count per series is bounded by the time range. Empty buckets are generated
last, from the preceding summary, and are never joined, sorted or shuffled. Long gaps are first
split into chunks to distribute the work across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tickloom.functions.prices import safe_divide
from tickloom.functions.times import (
    HOUR,
    bucket_number,
    bucket_start,
    floor_time,
    count_whole_intervals,
)
from tickloom.operators import fill
from tickloom.schemas import PRICE_COLUMNS, SERIES_KEY
from tickloom.session import get_shuffle_partition_count

# Column available to fill policies: the number of buckets in the anchored series.
ANCHORED_LENGTH_COLUMN = "_anchored_length"
_RANGE_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class Resampler:
    """Resamples ``values`` per ``key`` into buckets of ``width``, labelled by column ``bucket``."""

    width: timedelta = HOUR
    bucket: str = "hour_ts"
    key: tuple[str, ...] = SERIES_KEY
    time: str = "ts"
    values: tuple[str, ...] = PRICE_COLUMNS

    @property
    def additive_columns(self) -> tuple[str, ...]:
        """The summary columns that can be summed across buckets."""
        return (
            "tick_count",
            *(name for pair in self._totals().values() for name in pair),
        )

    def bucketed(self, ticks_df: DataFrame) -> DataFrame:
        """Drop ticks with a null key or timestamp and add the bucket start column."""
        for name in (*self.key, self.time):
            ticks_df = ticks_df.filter(col(name).isNotNull())
        return ticks_df.withColumn(self.bucket, floor_time(self.time, self.width))

    def summarise(self, ticks_df: DataFrame) -> DataFrame:
        """Aggregate each non-empty bucket to a tick count, time bounds, and value counts and sums.

        Summaries are mergeable and sufficient to build a series. Ticks are not deduplicated.
        """
        agg_exprs = []
        for name, (count_col, sum_col) in self._totals().items():
            agg_exprs += [count(name).alias(count_col), F.sum(name).alias(sum_col)]
        return (
            self.bucketed(ticks_df)
            .groupBy(*self.key, self.bucket)
            .agg(
                count("*").alias("tick_count"),
                F.min(self.time).alias("first_ts"),
                F.max(self.time).alias("last_ts"),
                *agg_exprs,
            )
        )

    def merge(self, summaries_df: DataFrame) -> DataFrame:
        """Merge summaries of disjoint sets of ticks into one row per key and bucket."""
        return summaries_df.groupBy(*self.key, self.bucket).agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in self.additive_columns),
        )

    def with_means(self, totals_df: DataFrame) -> DataFrame:
        """Add each value column's mean from its sum and count, or null if the count is zero."""
        return totals_df.withColumns(
            {
                name: safe_divide(col(sum_col), col(count_col))
                for name, (count_col, sum_col) in self._totals().items()
            }
        )

    def means(self, summaries_df: DataFrame) -> DataFrame:
        """Return the key, bucket, ``tick_count`` and means of each summary."""
        return self.with_means(summaries_df).select(
            *self.key, self.bucket, "tick_count", *self.values
        )

    def series(
        self,
        summaries_df: DataFrame,
        policy: fill.FillPolicy = fill.linear,
        *,
        anchored: bool = False,
        positions: tuple[int, int] | None = None,
        index: str = "hour_idx",
        spread: bool = True,
    ) -> DataFrame:
        """Build a contiguous series per key, indexed from 1, filling missing means by ``policy``.

        The series runs from the first tick's bucket through the last tick's. If ``anchored``,
        it instead steps from the first tick's exact timestamp without passing the last tick,
        which can exclude the last bucket and its ticks. ``positions`` limits the result to an
        inclusive index range without changing any value. Set ``spread=False`` to avoid a
        shuffle when keys are known to span few buckets.
        """
        series_window = Window.partitionBy(*self.key).orderBy("_number")
        unbounded_window = series_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def count_buckets(start_col: str, end_col: str) -> Column:
            return (
                count_whole_intervals(
                    F.min(start_col).over(unbounded_window),
                    F.max(end_col).over(unbounded_window),
                    self.width,
                )
                + 1
            )

        extent_exprs = {
            "_origin": F.min("_number").over(unbounded_window) - 1,
            "_next": lead("_number").over(series_window),
            "_covering_length": count_buckets(self.bucket, self.bucket),
            ANCHORED_LENGTH_COLUMN: count_buckets("first_ts", "last_ts"),
        }
        neighbour_exprs = fill.build_neighbour_columns(
            self.key, "_number", self.values, "_origin"
        )
        observed_df = (
            self.with_means(summaries_df)
            .withColumn("_number", bucket_number(self.bucket, self.width))
            .withColumns(extent_exprs)
            .selectExpr("*", "_number - _origin AS _own", *neighbour_exprs)
        )

        # Explode each observed bucket into itself plus the empty buckets before the next one.
        series_length = col(ANCHORED_LENGTH_COLUMN if anchored else "_covering_length")
        first = col("_own")
        last = least(expr("_next - _origin - 1"), series_length)
        if positions is not None:
            first = greatest(first, lit(positions[0]))
            last = least(last, lit(positions[1]))
        position = col(index)
        is_observed = position == col("_own")

        def fill_column(name: str) -> Column:
            context = fill.FillContext(
                position, when(is_observed, col(name)), *fill.get_neighbours(name)
            )
            return fill.up_to_position(policy, series_length)(context)

        return explode_range(
            observed_df, first, last, index, self.key if spread else None
        ).select(
            *self.key,
            bucket_start(col("_origin") + position, self.width).alias(self.bucket),
            position,
            *(fill_column(name).alias(name) for name in self.values),
            when(is_observed, col("tick_count")).otherwise(0).alias("tick_count"),
        )

    def _totals(self) -> dict[str, tuple[str, str]]:
        prefixes = {name: name.removesuffix("_price") for name in self.values}
        return {
            name: (f"{prefix}_count", f"{prefix}_sum")
            for name, prefix in prefixes.items()
        }


HOURLY_RESAMPLER = Resampler()


def explode_range(
    df: DataFrame,
    first: Column,
    last: Column,
    output_col: str,
    partition_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Explode each row over the integers ``first`` through ``last``; an empty range drops the row.

    The range is generated in chunks to avoid large arrays, even for centuries of hourly buckets.
    If ``partition_cols`` is given, rows are repartitioned by those columns and the chunk index.
    """
    chunk_starts = when(first <= last, sequence(first, last, lit(_RANGE_CHUNK_SIZE)))
    chunk_start = col("_chunk")
    df = df.withColumn("_chunk", explode(chunk_starts))
    if partition_cols is not None:
        # Set the partition count explicitly: unexploded chunks are tiny, so AQE would coalesce them.
        chunk_index = floor(chunk_start / _RANGE_CHUNK_SIZE)
        df = df.repartition(
            get_shuffle_partition_count(df.sparkSession), *partition_cols, chunk_index
        )
    chunk_values = sequence(
        chunk_start, least(chunk_start + _RANGE_CHUNK_SIZE - 1, last)
    )
    return df.withColumn(output_col, explode(chunk_values)).drop("_chunk")

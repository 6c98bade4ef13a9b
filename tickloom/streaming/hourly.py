"""Streaming jobs that keep hourly tables up to date."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import HOUR, WEEK, to_micros, shift_timestamp
from tickloom.jobs.incremental import IncrementalRefresh
from tickloom.operators.resample import HOURLY_RESAMPLER
from tickloom.plans.hourly import replace_nan_with_null
from tickloom.schemas import (
    HOURLY_MEANS_SCHEMA,
    HOURLY_SUMMARIES_SCHEMA,
    LONG,
    SERIES_KEY,
    SERIES_HOUR_KEY,
    TICKS_SCHEMA,
    VERSIONED_HOURLY_SCHEMA,
    build_schema,
)
from tickloom.sources.layouts import TimePartitionedLayout, UnpartitionedLayout
from tickloom.sources.scratch import materialised
from tickloom.sources.tables import Table, series_table
from tickloom.sources.watchlists import Watchlist
from tickloom.streaming.ingest import start_ingest
from tickloom.streaming.runner import MicroBatch, Schedule, get_max_landed_at, start

HOURLY_VERSION_COUNTS_SCHEMA = build_schema(VERSIONED_HOURLY_SCHEMA, versions_seen=LONG)


def get_hourly_means_table(spark: SparkSession, path: str) -> Table:
    """Return a table of hourly means (not gap-filled) with their underlying counts and sums."""
    return series_table(
        spark, path, build_schema(HOURLY_MEANS_SCHEMA, HOURLY_SUMMARIES_SCHEMA)
    )


def late_tick_table(spark: SparkSession, path: str) -> Table:
    """Return the side table for late ticks rejected by ``start_closed_hours``."""
    return Table(
        spark,
        path,
        TICKS_SCHEMA,
        TimePartitionedLayout("landed_week", "landed_at", (*SERIES_KEY, "ts"), WEEK),
    )


def start_running_means(
    ticks: DataFrame,
    means: Table,
    schedule: Schedule,
    max_lateness: timedelta | None = None,
) -> StreamingQuery:
    """Update each hourly mean as its ticks arrive, with no lateness limit by default.

    The table's counts and sums are the only state. Setting ``max_lateness`` avoids rewriting old
    partitions, but drops ticks whose hour lags the latest stored hour by more than that.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if means.has_applied(batch.change_id):
            return
        summaries_df = HOURLY_RESAMPLER.summarise(batch_df)
        if max_lateness is not None:
            summaries_df = summaries_df.filter(
                _is_after_latest_hour(means, -max_lateness - HOUR)
            )
        with materialised(summaries_df) as incoming_df:

            def merge_summaries(existing_df: DataFrame) -> DataFrame:
                combined_df = existing_df.select(*incoming_df.columns).union(
                    incoming_df
                )
                return HOURLY_RESAMPLER.with_means(HOURLY_RESAMPLER.merge(combined_df))

            means.rewrite(
                merge_summaries, means.partitions_of(incoming_df), batch.change_id
            )

    return start(ticks, process_batch, schedule)


def start_closed_hours(
    ticks: DataFrame,
    means: Table,
    late: Table,
    schedule: Schedule,
    grace: timedelta = 2 * HOUR,
) -> StreamingQuery:
    """Append each hour's mean once, ``grace`` after it ends, and route late ticks to ``late``.

    Hours close based on landing time. With a watermark on ``ts``, a single future-dated tick would
    close every hour. State is limited to summaries of open hours, stored with the checkpoint.
    """
    state_path = f"{schedule.checkpoint}/open_hours"
    open_hours = Table(
        means.spark,
        state_path,
        HOURLY_SUMMARIES_SCHEMA,
        UnpartitionedLayout(SERIES_HOUR_KEY),
    ).created()
    closes_at = shift_timestamp("hour_ts", HOUR + grace)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if open_hours.has_applied(batch.change_id):
            return
        # Never publish an hour twice, even if a file arrives out of landing order.
        is_on_time = (col("landed_at") < closes_at) & _is_after_latest_hour(means)
        is_closed = closes_at <= get_max_landed_at(batch_df)
        valid_df = HOURLY_RESAMPLER.bucketed(batch_df)
        late.append(valid_df.filter(~is_on_time), batch.change_id)
        incoming_df = HOURLY_RESAMPLER.summarise(valid_df.filter(is_on_time))
        with materialised(
            HOURLY_RESAMPLER.merge(open_hours.read().unionByName(incoming_df))
        ) as hours:
            means.append(
                HOURLY_RESAMPLER.with_means(hours.filter(is_closed)), batch.change_id
            )
            open_hours.replace(
                hours.filter(~is_closed.eqNullSafe(True)), batch.change_id
            )

    return start(ticks, process_batch, schedule)


def start_repair(ticks: DataFrame, hourly: Table, schedule: Schedule) -> StreamingQuery:
    """Incrementally refresh the standard hourly series from all ticks, with no lateness limit.

    Each batch is merged into the summaries stored with ``hourly``, and affected pages are rebuilt
    from them, so no tick is read twice. A new checkpoint therefore needs a new table or new files.
    """
    refresh = IncrementalRefresh(hourly)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        refresh.add(HOURLY_RESAMPLER.summarise(batch_df), batch.change_id)

    return start(ticks, process_batch, schedule)


def start_full_cycle(
    polls: Mapping[str, DataFrame],
    watchlist: Watchlist,
    ticks: Table,
    hourly: Table,
    schedule: Schedule,
) -> StreamingQuery:
    """Ingest every venue's polls into ``ticks`` and refresh ``hourly`` in a single stream.

    The hourly series stay in sync with the tick table. They include its existing history, and
    each batch picks up inserts, updates and deletes made by other jobs.
    """
    refresh = IncrementalRefresh(hourly)
    return start_ingest(polls, watchlist, ticks, schedule, afterwards=refresh.follow)


def start_newest_versions(
    hours: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Upsert the highest version of each hourly row and a version count, in any arrival order.

    ``table`` must use ``HOURLY_VERSION_COUNTS_SCHEMA`` and is the only state.
    """
    latest_value_aggs = [
        max_by(name, "row_version").alias(name)
        for name in VERSIONED_HOURLY_SCHEMA.names
        if name not in SERIES_HOUR_KEY
    ]

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        def merge_versions(existing_df: DataFrame) -> DataFrame:
            grouped = existing_df.unionByName(batch_df).groupBy(*SERIES_HOUR_KEY)
            return grouped.agg(
                *latest_value_aggs, F.sum("versions_seen").alias("versions_seen")
            )

        table.rewrite(merge_versions, table.partitions_of(batch_df), batch.change_id)

    return start(
        replace_nan_with_null(hours).withColumn("versions_seen", lit(1)),
        process_batch,
        schedule,
    )


def _is_after_latest_hour(means: Table, offset: timedelta = timedelta()) -> Column:
    """Return a predicate for ``hour_ts`` exceeding the latest hour in ``means`` plus ``offset``."""
    (latest,) = (
        means.read(means.partitions()[-1:])
        .select(unix_micros(F.max("hour_ts")))
        .first()
    )
    return (
        lit(True)
        if latest is None
        else unix_micros("hour_ts") > latest + to_micros(offset)
    )

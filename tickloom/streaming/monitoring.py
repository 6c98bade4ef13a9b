"""Streaming jobs for feed monitoring: a latest-price board and alerts for inactive series."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, struct
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import (
    HOUR,
    WEEK,
    bucket_number,
    to_micros,
    micros_between,
)
from tickloom.operators.keyed import filter_by_keys
from tickloom.schemas import (
    LONG,
    PRICE_TYPE,
    PRICE_COLUMNS,
    SERIES_KEY,
    TIMESTAMP,
    WATCHLIST_SCHEMA,
    build_schema,
)
from tickloom.sources.layouts import TimePartitionedLayout, UnpartitionedLayout
from tickloom.sources.scratch import materialised
from tickloom.sources.tables import Table
from tickloom.streaming.runner import (
    MicroBatch,
    Schedule,
    get_max_landed_at,
    start,
    start_upserts,
    upsert_into,
)

PRICE_BOARD_SCHEMA = build_schema(
    WATCHLIST_SCHEMA,
    ts=TIMESTAMP,
    poll_id=LONG,
    **dict.fromkeys(PRICE_COLUMNS, PRICE_TYPE),
    tick_count=LONG,
)
ALERTS_SCHEMA = build_schema(
    WATCHLIST_SCHEMA, silent_from=TIMESTAMP, resumed_at=TIMESTAMP
)
_ACTIVE_INTERVALS_SCHEMA = build_schema(
    WATCHLIST_SCHEMA, active_from=TIMESTAMP, silent_from=TIMESTAMP
)


def board_table(spark: SparkSession, path: str) -> Table:
    """Return the latest-price table written by ``start_price_board``."""
    return Table(spark, path, PRICE_BOARD_SCHEMA, UnpartitionedLayout(SERIES_KEY))


def start_price_board(
    ticks: DataFrame, board: Table, schedule: Schedule
) -> StreamingQuery:
    """Upsert each series' tick count and latest tick by ``ts``, regardless of arrival order."""
    latest_df = (
        ticks.dropna(subset=["symbol", "ts"])
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(struct("ts", "poll_id", *PRICE_COLUMNS)).alias("tick"),
            count("*").alias("count"),
        )
        .select(*SERIES_KEY, "tick.*", col("count").alias("tick_count"))
    )
    return start_upserts(latest_df, board, SERIES_KEY, schedule)


def alert_table(spark: SparkSession, path: str) -> Table:
    """Return the alert table written by ``start_silence_alerts``."""
    layout = TimePartitionedLayout(
        "week", "silent_from", (*SERIES_KEY, "silent_from"), WEEK
    )
    return Table(spark, path, ALERTS_SCHEMA, layout)


def start_silence_alerts(
    ticks: DataFrame,
    watchlist: DataFrame,
    alerts: Table,
    schedule: Schedule,
    patience: timedelta = 2 * HOUR,
) -> StreamingQuery:
    """Alert when a watchlisted series is inactive longer than ``patience``; resolve on recovery.

    Ticks must arrive in landing order. Inactivity is measured against the latest landing time
    across all series, so an alert does not wait for the inactive series' next tick. The state is
    each series' latest active interval, stored with the checkpoint.
    """
    state_path = f"{schedule.checkpoint}/latest_spans"
    state_table = Table(
        alerts.spark,
        state_path,
        _ACTIVE_INTERVALS_SCHEMA,
        UnpartitionedLayout(SERIES_KEY),
    ).created()
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(
        "active_from", "silent_from"
    )
    resumed_at = lead("active_from").over(series_window)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if state_table.has_applied(batch.change_id):
            return
        incoming_df = filter_by_keys(
            _compute_active_intervals(batch_df, patience), watchlist.select(*SERIES_KEY)
        )
        gap_micros = micros_between(
            "silent_from", coalesce("resumed_at", get_max_landed_at(batch_df))
        )
        combined_df = (
            state_table.read()
            .unionByName(incoming_df)
            .withColumn("resumed_at", resumed_at)
        )
        with materialised(combined_df) as intervals_df:
            alerts_df = intervals_df.filter(gap_micros > to_micros(patience)).select(
                *ALERTS_SCHEMA.names
            )
            # Skip unchanged open alerts to avoid rewriting their weekly partitions.
            updates_df = alerts_df.subtract(
                alerts.read(alerts.partitions_of(alerts_df))
            )
            upsert_into(
                alerts, updates_df, (*SERIES_KEY, "silent_from"), batch.change_id
            )
            state_table.replace(
                intervals_df.filter(col("resumed_at").isNull()), batch.change_id
            )

    return start(ticks.select(*SERIES_KEY, "landed_at"), process_batch, schedule)


def _compute_active_intervals(ticks_df: DataFrame, patience: timedelta) -> DataFrame:
    """Return each series' min and max landing time per bucket too short to hold an alert gap."""
    return (
        ticks_df.groupBy(*SERIES_KEY, bucket_number("landed_at", patience))
        .agg(
            F.min("landed_at").alias("active_from"),
            F.max("landed_at").alias("silent_from"),
        )
        .select(*_ACTIVE_INTERVALS_SCHEMA.names)
    )

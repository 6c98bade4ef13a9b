"""Shared streaming helpers for configuring triggers and writing micro-batches to tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import POLL_INTERVAL, to_interval_string
from tickloom.operators.keyed import upsert_by_keys
from tickloom.session import overridden
from tickloom.sources.scratch import materialised
from tickloom.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """A stream's checkpoint location and trigger interval; ``every=None`` stops once caught up.

    ``settings`` holds Spark config overrides for this stream only, such as its state store or
    number of shuffle partitions.
    """

    checkpoint: str
    every: timedelta | None = POLL_INTERVAL
    settings: Mapping[str, str | int] = field(default_factory=dict)


class MicroBatch(NamedTuple):
    """Identifiers for a micro-batch.

    ``change_id`` is stable across replays and unique across streams, so a ``Table`` can use it
    as an idempotency key to apply the batch exactly once.
    """

    number: int
    change_id: str


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], object],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch(batch_df, batch)`` per micro-batch."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(
            batch_df,
            MicroBatch(batch_id, f"{query_id or schedule.checkpoint}/{batch_id}"),
        )
        log.info("stored batch %d of the stream at %s", batch_id, schedule.checkpoint)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    if schedule.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=to_interval_string(schedule.every))
    # A streaming query copies the session config at startup, so a temporary override is enough.
    with overridden(stream_df.sparkSession, schedule.settings):
        return writer.start(checkpointLocation=schedule.checkpoint)


def start_upserts(
    aggregate_df: DataFrame, table: Table, key_cols: Sequence[str], schedule: Schedule
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregate into ``table`` on each batch."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with materialised(batch_df) as updates_df:
            upsert_into(table, updates_df, key_cols, batch.change_id)

    return start(aggregate_df, process_batch, schedule, "update")


def upsert_into(
    table: Table, df: DataFrame, key_cols: Sequence[str], change_id: str
) -> None:
    """Upsert ``df`` into ``table`` by ``key_cols``, rewriting only the partitions in ``df``."""
    table.rewrite(
        lambda existing_df: upsert_by_keys(existing_df, df.select(*key_cols), df),
        table.partitions_of(df),
        change_id,
    )


def get_max_landed_at(batch_df: DataFrame) -> Column:
    """Return the batch's maximum ``landed_at`` as a literal, used as the stream's current time."""
    (max_micros,) = batch_df.select(unix_micros(F.max("landed_at"))).first()
    return timestamp_micros(lit(max_micros).cast("long"))

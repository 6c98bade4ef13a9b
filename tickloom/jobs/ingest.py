"""Ingest landed responses into the tick table and quarantine invalid records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.functions.times import WEEK
from tickloom.plans import responses
from tickloom.plans.tick_quality import rejection_reason
from tickloom.schemas import (
    POLLS_SCHEMA,
    STRING,
    TICKS_SCHEMA,
    VENUE_POLLS_SCHEMA,
    build_schema,
)
from tickloom.sources.landing import read_landing_files
from tickloom.sources.layouts import TimePartitionedLayout
from tickloom.sources.tables import Table

_QUARANTINE_PARTITIONING = TimePartitionedLayout(
    "landed_week", "landed_at", ("reason", "landed_at"), WEEK
)


def ingest_polls(
    polls: Mapping[str, DataFrame],
    watchlist: DataFrame,
    ticks: Table,
    load_id: str | None = None,
) -> DataFrame:
    """Append ticks parsed from each venue's watchlisted polls and return the appended rows.

    Invalid polls are skipped. Reruns with the same ``load_id`` are idempotent.
    """
    load_id = ticks.append(responses.parse_watchlisted_ticks(polls, watchlist), load_id)
    return ticks.read_appended(load_id).select(*TICKS_SCHEMA.names)


def ingest_folders(
    folders: Mapping[str, str],
    watchlist: DataFrame,
    ticks: Table,
    load_id: str | None = None,
    file_format: str = "json",
) -> DataFrame:
    """Read each venue's landing folder and load it with ``ingest_polls``."""
    polls = {
        venue: read_landing_files(ticks.spark, folder, POLLS_SCHEMA, file_format)
        for venue, folder in folders.items()
    }
    return ingest_polls(polls, watchlist, ticks, load_id)


def quarantine_polls(
    spot_polls: DataFrame, perp_polls: DataFrame, path: str
) -> DataFrame:
    """Overwrite the table at ``path`` with responses that yield no ticks, and return its rows."""
    table = Table(
        spot_polls.sparkSession,
        path,
        build_schema(VENUE_POLLS_SCHEMA, reason=STRING),
        _QUARANTINE_PARTITIONING,
    )
    table.replace(responses.find_rejected_polls(spot_polls, perp_polls))
    return table.read()


def quarantine_ticks(ticks: DataFrame, valid_table: Table, path: str) -> DataFrame:
    """Split ``ticks`` between ``valid_table`` and a quarantine table at ``path``.

    Overwrites both tables and returns the quarantined rows.
    """
    validated_df = ticks.withColumn("reason", rejection_reason())
    quarantine_table = Table(
        valid_table.spark,
        path,
        build_schema(TICKS_SCHEMA, reason=STRING),
        _QUARANTINE_PARTITIONING,
    )
    quarantine_table.replace(validated_df.filter(col("reason").isNotNull()))
    valid_table.replace(validated_df.filter(col("reason").isNull()))
    return quarantine_table.read()

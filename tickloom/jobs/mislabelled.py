"""Quarantine ticks that carry one instrument's prices under other symbols.

A move updates two tables under one id: it appends the rows to the quarantine table, and is
committed once they are also deleted from the tick table. Every run first rolls back the append of
any interrupted move, so no tick is lost or duplicated, even if new ticks have arrived since.
"""

from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from tickloom.functions.times import WEEK
from tickloom.schemas import (
    LONG,
    PRICE_COLUMNS,
    SERIES_KEY,
    STORED_TICKS_SCHEMA,
    STRING,
    build_schema,
)
from tickloom.sources.layouts import TimePartitionedLayout
from tickloom.sources.scratch import materialised
from tickloom.sources.tables import Table

_OBSERVATION_COLUMNS = ("ts", *PRICE_COLUMNS)
_MOVE_ID_PREFIX = "move-"


def open_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Open the quarantine table, which stores each tick with its source poll id and move id."""
    schema = build_schema(STORED_TICKS_SCHEMA, source_poll_id=LONG, move_id=STRING)
    return Table(
        spark,
        path,
        schema,
        TimePartitionedLayout("tick_week", "ts", (*SERIES_KEY, "ts"), WEEK),
    )


def quarantine_mislabelled(
    ticks: Table, quarantine: Table, venue: str, symbol: str
) -> None:
    """Quarantine the venue's ticks of other symbols that match a ``symbol`` tick's time and prices.

    Price comparison is null-safe, but ticks with a null symbol, a null timestamp or all-null
    prices are never moved. All duplicates of a matching row are moved. Only the affected date
    partitions are rewritten, and concurrently appended ticks are left for the next run.
    """
    _roll_back_incomplete_moves(ticks, quarantine.created())
    is_comparable = (
        (col("venue") == venue) & isnotnull("ts") & coalesce(*PRICE_COLUMNS).isNotNull()
    )
    is_candidate = is_comparable & (col("symbol") != symbol)
    move_id = f"{_MOVE_ID_PREFIX}{uuid4().hex}"
    stored_ticks = ticks.read()
    with materialised(
        _get_source_observations(
            stored_ticks.filter(is_comparable & (col("symbol") == symbol))
        )
    ) as originals:

        def move_to_quarantine(rows: DataFrame) -> DataFrame:
            mislabelled = rows.filter(is_candidate).join(originals, _is_copy())
            quarantine.append(mislabelled.withColumn("move_id", lit(move_id)), move_id)
            unmatched = rows.filter(is_candidate).join(
                originals, _is_copy(), "left_anti"
            )
            return unmatched.union(rows.filter(~is_candidate.eqNullSafe(True)))

        dates = ticks.partitions_of(
            stored_ticks.filter(is_candidate).join(originals, _is_copy(), "left_semi")
        )
        if dates:
            ticks.rewrite(move_to_quarantine, dates, move_id, beside_appends=True)


def _get_source_observations(source: DataFrame) -> DataFrame:
    """Deduplicate the source series by timestamp and prices, keeping the earliest poll id."""
    observation_columns = (
        col(name).alias(f"source_{name}") for name in _OBSERVATION_COLUMNS
    )
    return source.groupBy(*observation_columns).agg(
        F.min("poll_id").alias("source_poll_id")
    )


def _is_copy() -> Column:
    same_prices = (
        col(name).eqNullSafe(col(f"source_{name}")) for name in PRICE_COLUMNS
    )
    return reduce(and_, same_prices, col("ts") == col("source_ts"))


def _roll_back_incomplete_moves(ticks: Table, quarantine: Table) -> None:
    # Checked against a different tick table, every previous move would appear incomplete.
    tick_table_id = ticks.existing().setting("identity", uuid4().hex)
    if quarantine.setting("ticks", tick_table_id) != tick_table_id:
        raise ValueError(f"{quarantine.path} is the quarantine of another tick table")
    for change in quarantine.changes(0, quarantine.version()):
        if change.change_id.startswith(_MOVE_ID_PREFIX) and ticks.cancel(
            change.change_id
        ):
            _roll_back_move(quarantine, change.change_id, change.partitions)


def _roll_back_move(quarantine: Table, move_id: str, weeks: set[str]) -> None:
    is_other_move = col("move_id") != move_id
    quarantine.rewrite(
        lambda rows: rows.filter(is_other_move), weeks, f"undo-{move_id}"
    )

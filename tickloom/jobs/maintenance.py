"""Table maintenance jobs: deletes, corrections and compaction.

Key-based changes first scan only the key columns to find the affected partitions, then rewrite
just those. All of these jobs can run concurrently with ingestion: rows that arrive during a job
are treated as appended after it.
"""

from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnan,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tickloom.jobs.incremental import DELETION_PREFIX, IncrementalRefresh
from tickloom.jobs.retention import get_archive_table
from tickloom.operators.keyed import keep_last
from tickloom.plans import accounting
from tickloom.plans.hourly import current_rows
from tickloom.schemas import (
    LONG,
    PRICE_COLUMNS,
    SERIES_KEY,
    SERIES_HOUR_KEY,
    STRING,
    TICKS_SCHEMA,
    build_schema,
)
from tickloom.sources.layouts import UnpartitionedLayout
from tickloom.sources.scratch import materialise, materialised
from tickloom.sources.tables import Table

_REMOVAL_COUNTS_SCHEMA = build_schema(
    venue=STRING, rows_removed=LONG, symbols_removed=LONG
)
_CORRECTION_JOIN_KEYS = ["poll_id", "symbol"]
_CORRECTION_COLUMNS = (*PRICE_COLUMNS, "correction_id")


def delete_by_keys(table: Table, keys: DataFrame) -> None:
    """Delete rows that match ``keys``, using all of its columns as the join key."""
    _amend_table(table, [keys], change_id=f"{DELETION_PREFIX}{uuid4().hex}")


def correct_ticks(ticks: Table, corrections: DataFrame) -> None:
    """Update each tick with the non-null prices and the ID of its latest correction.

    Corrections that are not newer than the one already applied are ignored, so replaying a batch
    is idempotent.
    """
    _amend_table(ticks, corrections=corrections)


def amend_history(
    ticks: Table,
    hourly: Table,
    retracted: DataFrame | None = None,
    corrections: DataFrame | None = None,
    delisted: DataFrame | None = None,
    change_id: str | None = None,
) -> None:
    """Retract polls, correct prices and purge symbols in one rewrite, then refresh ``hourly``.

    Purges also cover the archive and the summaries. After an interruption, retry with the same
    ``change_id``: ticks that arrived after the rewrite are then kept, even if they match a key.
    """
    refresh = IncrementalRefresh(hourly.existing())
    change_id = change_id or uuid4().hex
    delete_keys = [] if retracted is None else [retracted.select("poll_id")]
    with refresh.following(ticks):
        if ticks.has_applied(change_id):
            return
        if delisted is not None:
            delete_keys.append(delisted.select("symbol"))
            # Purge derived tables first, so ticks that survive the purge keep their derived rows.
            for derived_table in filter(
                None, [get_archive_table(ticks), *refresh.side_tables(), hourly]
            ):
                delete_by_keys(derived_table, delisted.select("symbol"))
        _amend_table(ticks, delete_keys, corrections, change_id)


def drop_superseded(hourly: Table) -> None:
    """Keep the latest row per series and hour, rewriting only weeks with duplicates or NaNs."""
    has_nan = F.max(greatest(*map(isnan, PRICE_COLUMNS)))
    hours = (
        hourly.read()
        .groupBy(*SERIES_HOUR_KEY)
        .agg(((count("*") > 1) | has_nan).alias("untidy"))
    )
    hourly.rewrite(
        current_rows, hourly.partitions_of(hours.filter("untidy")), beside_appends=True
    )


def purge_symbols(
    tables: Mapping[str, Table], symbols: DataFrame, change_id: str | None = None
) -> DataFrame:
    """Delete the given symbols, across all venues, from ``tables`` and their derived tables.

    This includes a tick table's archive and an hourly table's summaries. Returns counts of rows
    removed, rows kept and symbols removed per table and venue; a rerun with the same ``change_id``
    reports the same removal counts.
    """
    symbol_keys = symbols.select("symbol").distinct()
    change_id = change_id or uuid4().hex
    reports = []
    for name, table in tables.items():
        purge_log = table.companion(
            "purges", _REMOVAL_COUNTS_SCHEMA, UnpartitionedLayout(("venue",))
        )
        removal_counts = purge_log.read_appended(
            purge_log.append(_count_removals(table.read(), symbol_keys), change_id)
        )
        for derived_table in filter(
            None, [get_archive_table(table), *IncrementalRefresh(table).side_tables()]
        ):
            delete_by_keys(derived_table, symbol_keys)
        delete_by_keys(table, symbol_keys)
        reports.append(
            removal_counts.join(
                table.read().groupBy("venue").count(), "venue", "left"
            ).select(
                lit(name).alias("table_name"),
                "venue",
                "rows_removed",
                zeroifnull("count").alias("rows_kept"),
                "symbols_removed",
            )
        )
    return reduce(DataFrame.unionByName, reports)


def compact_ticks(ticks: Table, dates: Collection[str] | None = None) -> DataFrame:
    """Compact and deduplicate the given date partitions, or all of them by default.

    Rows are duplicates only if every tick column matches; repeated prices in a quiet market come
    from different polls and are kept. Returns each venue's daily row counts before and after.
    """
    counts_before = materialise(
        accounting.compute_daily_totals(ticks.read(dates)).drop("last_price_sum")
    )
    metadata_aggs = [
        F.max(name).alias(name)
        for name in ticks.schema.names
        if name not in TICKS_SCHEMA.names
    ]
    ticks.rewrite(
        lambda rows: rows.groupBy(*TICKS_SCHEMA.names).agg(*metadata_aggs),
        dates,
        beside_appends=True,
    )
    return accounting.build_rewrite_report(ticks.read(dates), counts_before)


def _amend_table(
    table: Table,
    delete_keys: Sequence[DataFrame] = (),
    corrections: DataFrame | None = None,
    change_id: str | None = None,
) -> None:
    """Delete rows by key and correct the rest, rewriting each affected partition once."""
    with ExitStack() as stack:
        key_dfs = [
            stack.enter_context(materialised(keys.dropna().distinct()))
            for keys in delete_keys
        ]
        existing_df, latest_corrections = table.read(), None
        matches = [
            existing_df.join(keys, keys.columns, "left_semi") for keys in key_dfs
        ]
        if corrections is not None:
            latest_corrections = stack.enter_context(
                materialised(_get_latest_corrections(corrections))
            )
            matches.append(
                existing_df.join(latest_corrections, _CORRECTION_JOIN_KEYS)
                .filter(_is_newer_correction())
                .drop("fix")
            )

        def apply_changes(rows: DataFrame) -> DataFrame:
            for keys in key_dfs:
                rows = rows.join(keys, keys.columns, "left_anti")
            return (
                rows
                if latest_corrections is None
                else _apply_corrections(rows, latest_corrections)
            )

        affected_partitions = (
            table.partitions_of(reduce(DataFrame.unionByName, matches))
            if matches
            else []
        )
        table.rewrite(
            apply_changes, affected_partitions, change_id, beside_appends=True
        )


def _get_latest_corrections(corrections: DataFrame) -> DataFrame:
    latest_df = keep_last(corrections, _CORRECTION_JOIN_KEYS, "correction_id")
    return latest_df.select(
        *_CORRECTION_JOIN_KEYS, struct(*_CORRECTION_COLUMNS).alias("fix")
    )


def _is_newer_correction() -> Column:
    return coalesce(col("fix.correction_id") > col("correction_id"), isnotnull("fix"))


def _apply_corrections(ticks: DataFrame, corrections: DataFrame) -> DataFrame:
    correction = when(_is_newer_correction(), col("fix"))
    corrected_columns = {
        name: coalesce(correction[name], name) for name in _CORRECTION_COLUMNS
    }
    return ticks.join(corrections, _CORRECTION_JOIN_KEYS, "left").withColumns(
        corrected_columns
    )


def _count_removals(rows: DataFrame, symbol_keys: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*SERIES_KEY)
        .count()
        .join(symbol_keys.withColumn("listed", lit(True)), "symbol", "left")
        .groupBy("venue")
        .agg(
            F.sum(when(col("listed"), col("count")).otherwise(0)).alias("rows_removed"),
            count("listed").alias("symbols_removed"),
        )
    )

"""Expire old ticks into an archive of hourly summaries, from which series can still be built.

A run updates two tables and can be interrupted between the writes. Each run therefore tags its
summaries with a run number, and they are committed only once the tick table records that run's
delete. Uncommitted summaries are never read, and late-arriving ticks expire in a later run.
"""

from collections.abc import Collection
from datetime import date, datetime
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickloom.functions.times import utc_date, utc_instant
from tickloom.operators.resample import HOURLY_RESAMPLER
from tickloom.schemas import HOURLY_SUMMARIES_SCHEMA, LONG, build_schema
from tickloom.sources.tables import Table, series_table

ARCHIVE_SCHEMA = build_schema(HOURLY_SUMMARIES_SCHEMA, expiry_run=LONG)


def expire_ticks(ticks: Table, archive_path: str, before: date | datetime) -> DataFrame:
    """Summarise, then delete, ticks with a non-null symbol and a ``ts`` earlier than ``before``.

    Returns all archived summaries. The tick table records its archive path, which cannot change.
    """
    if ticks.existing().setting("archive") is None:
        series_table(ticks.spark, archive_path, ARCHIVE_SCHEMA).created()
    if (recorded_path := ticks.setting("archive", archive_path)) != archive_path:
        raise ValueError(f"{ticks.path} already has its archive at {recorded_path}")
    archive = get_archive_table(ticks)
    run_id = len(_runs(archive))
    version = ticks.version()

    is_expired = col("symbol").isNotNull() & (col("ts") < utc_instant(before))
    summaries = HOURLY_RESAMPLER.summarise(ticks.read().filter(is_expired))
    archive.append(
        summaries.withColumn("expiry_run", lit(run_id)), _expiry_change_id(run_id)
    )
    archived_hours = archive.read_appended(_expiry_change_id(run_id))
    affected_partitions = ticks.partitions_of(
        archived_hours.withColumnRenamed("hour_ts", "ts")
    )
    # Ticks appended after the summaries were computed must not be deleted.
    is_retained = ~is_expired.eqNullSafe(True)
    ticks.rewrite(
        lambda rows: rows.filter(is_retained),
        affected_partitions,
        _expiry_change_id(run_id),
        version,
        beside_appends=True,
    )
    return HOURLY_RESAMPLER.merge(_read_committed_archive(ticks, archive)).to(
        HOURLY_SUMMARIES_SCHEMA
    )


def summarise_full_history(
    ticks: Table, dates: Collection[str] | None = None
) -> DataFrame:
    """Return hourly summaries of both live and expired ticks, optionally limited to ``dates``."""
    live = HOURLY_RESAMPLER.summarise(ticks.read(dates))
    archive = get_archive_table(ticks)
    if archive is None:
        return live
    archived = _read_committed_archive(ticks, archive)
    if dates is not None:
        archived = archived.filter(utc_date("hour_ts").cast("string").isin(list(dates)))
    return HOURLY_RESAMPLER.merge(live.unionByName(archived))


def get_archive_table(ticks: Table) -> Table | None:
    """Return the tick table's archive, or None if expiry has never run on it."""
    path = ticks.setting("archive")
    return None if path is None else series_table(ticks.spark, path, ARCHIVE_SCHEMA)


def _read_committed_archive(ticks: Table, archive: Table) -> DataFrame:
    committed_runs = [
        run_id
        for run_id in _runs(archive)
        if ticks.has_applied(_expiry_change_id(run_id))
    ]
    return (
        archive.read().filter(col("expiry_run").isin(committed_runs)).drop("expiry_run")
    )


def _runs(archive: Table) -> list[int]:
    return list(
        takewhile(
            lambda run_id: archive.has_applied(_expiry_change_id(run_id)), count()
        )
    )


def _expiry_change_id(run_id: int) -> str:
    return f"expiry-{run_id}"

"""Keep the hourly table in sync with the tick table.

Rows are merged before they are written, so readers never see both the old and the new version of
a row. Only the week partitions that changed are rewritten, each of them once.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType

from tickloom.functions.times import utc_date
from tickloom.jobs.retention import summarise_full_history
from tickloom.plans import hourly as series
from tickloom.plans.responses import parse_watchlisted_ticks
from tickloom.schemas import HOURLY_SCHEMA, PERP, SERIES_KEY, build_schema
from tickloom.sources.scratch import materialise, materialised
from tickloom.sources.tables import Table, series_table


def upsert_hours(summaries: DataFrame, hourly: Table) -> None:
    """Upsert the standard series into the table by hour, preserving other stored hours."""
    _upsert_hourly(series.standard_series(summaries), hourly)


def replace_series(summaries: DataFrame, hourly: Table) -> None:
    """Fully replace every series in ``summaries``, removing its stale hours.

    Other stored series are preserved, deduplicated to the last written row for each hour.
    """
    with materialised(series.filter_standard_venues(summaries)) as summaries:
        _upsert_hourly(
            series.standard_series(summaries),
            hourly,
            summaries.select(*SERIES_KEY).distinct(),
        )


def backfill(
    summaries: DataFrame, hourly: Table, first_day: date, last_day: date
) -> DataFrame:
    """Upsert the hours within an inclusive UTC date range and return the updated table.

    The full history is still read because positions and filled prices depend on it. ``rebuilt``
    flags the hours that this run computed from ticks.
    """
    in_range = utc_date("hour_ts").between(first_day, last_day)
    version = hourly.version()
    with _cached_merged_rows(
        series.standard_series(summaries).filter(in_range), hourly
    ) as rows:
        # The rebuilt hours of a series are contiguous, so the first and last identify them all.
        bounds = F.min("hour_ts").alias("first"), F.max("hour_ts").alias("last")
        rebuilt_ranges = materialise(
            rows.filter("rebuilt").groupBy(*SERIES_KEY).agg(*bounds)
        )
        _rewrite_changed_weeks(rows, hourly, version)
    is_rebuilt = col("hour_ts").between(col("first"), col("last")).eqNullSafe(True)
    with_ranges = hourly.read().join(rebuilt_ranges, list(SERIES_KEY), "left")
    return with_ranges.select(*HOURLY_SCHEMA.names, is_rebuilt.alias("rebuilt"))


def run_ingest_and_refresh(
    polls: Mapping[str, DataFrame],
    watchlist: DataFrame,
    ticks: Table,
    hourly: Table,
    load_id: str,
) -> None:
    """Ingest the venues' polls, then rebuild every hourly series from the full tick table.

    Ingestion is idempotent per ``load_id``, so an interrupted run can be retried with the same id.
    For frequent refreshes, use ``IncrementalRefresh.follow``, which reads only the new ticks.
    """
    ticks.append(parse_watchlisted_ticks(polls, watchlist), load_id)
    replace_series(summarise_full_history(ticks), hourly)


def repair_zero_fill(stored: DataFrame, path: str) -> DataFrame:
    """Write the stored perp series to ``path`` with zero prices interpolated, and return them."""
    repaired = series_table(
        stored.sparkSession, path, build_schema(HOURLY_SCHEMA, had_gap=BooleanType())
    )
    perp_hours = series.current_rows(stored.filter(col("venue") == PERP))
    repaired.replace(series.interpolate_invalid_prices(perp_hours))
    return repaired.read()


def _upsert_hourly(
    fresh: DataFrame, hourly: Table, whole_series: DataFrame | None = None
) -> None:
    version = hourly.version()
    if not hourly.partitions():
        hourly.rewrite(lambda _: series.with_initial_version(fresh), since=version)
        return
    with _cached_merged_rows(fresh, hourly, whole_series) as rows:
        _rewrite_changed_weeks(rows, hourly, version)


@contextmanager
def _cached_merged_rows(
    fresh: DataFrame, hourly: Table, whole_series: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield the cached merge result, fully replacing the series listed in ``whole_series``."""
    stored = hourly.created().read()
    if whole_series is None:
        flagged = stored.withColumn("superseded", lit(False))
    else:
        superseded_keys = whole_series.withColumn("superseded", lit(True))
        flagged = stored.join(superseded_keys, list(SERIES_KEY), "left")
    rows = series.reconciled(flagged, fresh, stored).persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _rewrite_changed_weeks(rows: DataFrame, hourly: Table, version: int) -> None:
    change_kind = col("change_kind")
    changed_weeks = hourly.partitions_of(rows.filter(change_kind.isNotNull()))
    output_rows = rows.filter(
        ~change_kind.eqNullSafe("delete") & hourly.partition_name().isin(changed_weeks)
    )
    hourly.rewrite(lambda _: output_rows, changed_weeks, since=version)

"""Incremental refresh of the hourly table; cost scales with the changes, not the full history.

Hourly summaries of all processed ticks are stored under the hourly table's folder, partitioned by
week, with one extent row per series in the null partition. A refresh first updates the summaries
and marks the affected pages as stale in the extents. It then rebuilds those pages and rewrites
only the weekly partitions with changed hours. Either step is safe to retry after an interruption.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode_outer,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from tickloom.functions.times import WEEK, floor_time, utc_date
from tickloom.jobs.retention import summarise_full_history
from tickloom.operators.keyed import upsert_by_keys
from tickloom.operators.resample import HOURLY_RESAMPLER
from tickloom.plans import pages
from tickloom.plans.hourly import (
    with_initial_version,
    build_change_feed,
    filter_standard_venues,
    reconciled,
)
from tickloom.schemas import (
    HOURLY_SCHEMA,
    HOURLY_SUMMARIES_SCHEMA,
    SERIES_HOUR_KEY,
    STRING,
    build_schema,
)
from tickloom.sources.layouts import UnpartitionedLayout
from tickloom.sources.scratch import materialised
from tickloom.sources.tables import NULL_PARTITION, ConcurrentModificationError, Table

# Change ID prefix for delete-by-key operations.
DELETION_PREFIX = "deletion-"
_SUMMARIES_SCHEMA = build_schema(HOURLY_SUMMARIES_SCHEMA, pages.EXTENTS_SCHEMA)
_CHANGE_LISTS_SCHEMA = build_schema(HOURLY_SCHEMA, change_kind=STRING, change_id=STRING)


class IncrementalRefresh:
    """Keeps ``hourly`` in sync with the standard series of all ticks processed so far."""

    def __init__(self, hourly: Table):
        self._hourly = hourly
        self._summaries = hourly.companion(
            "summaries", _SUMMARIES_SCHEMA, hourly.layout
        )
        self._change_lists = hourly.companion(
            "changes", _CHANGE_LISTS_SCHEMA, UnpartitionedLayout(SERIES_HOUR_KEY)
        )

    def side_tables(self) -> list[Table]:
        """Return the existing companion tables. They contain prices, so purges must cover them."""
        return [
            table for table in (self._summaries, self._change_lists) if table.exists()
        ]

    def follow(self, ticks: Table) -> None:
        """Sync the hourly table with all changes made to ``ticks`` since the last call.

        Appended files are read once. Date partitions that were rewritten, e.g. by a retraction,
        correction or compaction, are summarised again. Only the first call does a full scan.
        Concurrent jobs are supported: on a conflict, a job resumes from the other's last commit.
        """
        while True:
            with suppress(ConcurrentModificationError):
                self._summarise_changes(ticks.existing())
                self._rebuild_stale_pages()
                return

    @contextmanager
    def following(self, ticks: Table) -> Iterator[Table]:
        """Sync with ``ticks`` before and after a block that modifies it.

        The first sync starts tracking hours written by a full refresh, so that they are deleted
        if the last tick of their series is removed.
        """
        self.follow(ticks)
        yield ticks
        self.follow(ticks)

    def add(self, summaries: DataFrame, change_id: str) -> None:
        """Merge summaries of new ticks, however late they arrive. Idempotent per ``change_id``."""
        self._add(summaries, change_id)
        self._rebuild_stale_pages()

    def add_and_list_changes(self, summaries: DataFrame, change_id: str) -> DataFrame:
        """Like ``add``, but return the hourly change feed; a rerun returns the same rows."""
        self._add(summaries, change_id)
        self._rebuild_stale_pages(listed_as=change_id)
        change_feed = self._change_lists.created().read()
        return change_feed.filter(col("change_id") == change_id).drop("change_id")

    def _summarise_changes(self, ticks: Table) -> None:
        prefix = f"{ticks.path}@"
        summaries_version = self._summaries.version()
        synced_version = self._last_followed(prefix, summaries_version)
        ticks_version = ticks.version()
        if ticks_version == synced_version:
            return
        changes = (
            None
            if synced_version is None
            else ticks.changes(synced_version, ticks_version)
        )
        if changes and not any(change.replaced for change in changes):
            self._add(
                HOURLY_RESAMPLER.summarise(ticks.read_added(changes)),
                f"{prefix}{ticks_version}",
                summaries_version,
            )
            return
        dates = (
            {date for change in changes for date in change.partitions}
            if changes
            else None
        )
        history = summarise_full_history(ticks, dates)
        # A file that arrived during file listing would be double-counted by the next call.
        if ticks.has_changed(ticks_version, dates):
            raise ConcurrentModificationError(
                f"{ticks.path} changed while it was listed"
            )
        self._restate(history, dates, f"{prefix}{ticks_version}", summaries_version)

    def _last_followed(self, prefix: str, summaries_version: int) -> int | None:
        for version in range(summaries_version, 0, -1):
            (change,) = self._summaries.changes(version - 1, version)
            if change.change_id.startswith(prefix):
                return int(change.change_id.removeprefix(prefix))
        return None

    def _add(
        self, summaries: DataFrame, change_id: str, base_version: int | None = None
    ) -> None:
        if self._summaries.has_applied(change_id):
            return
        version = self._summaries.version() if base_version is None else base_version
        self._rebuild_stale_pages()
        with materialised(filter_standard_venues(summaries)) as new_summaries:

            def merge_summaries(existing_df: DataFrame) -> DataFrame:
                merged_summaries = HOURLY_RESAMPLER.merge(
                    _select_hourly_summaries(existing_df).unionByName(new_summaries)
                )
                extents = pages.update_extents(self._extents(), new_summaries)
                return merged_summaries.unionByName(extents, allowMissingColumns=True)

            partitions = [*self._summaries.partitions_of(new_summaries), NULL_PARTITION]
            self._summaries.rewrite(merge_summaries, partitions, change_id, version)

    def _restate(
        self,
        summaries: DataFrame,
        dates: Collection[str] | None,
        change_id: str,
        base_version: int,
    ) -> None:
        """Overwrite the stored summaries for ``dates`` (all dates if None) with ``summaries``."""
        self._rebuild_stale_pages()
        existing_df = _select_hourly_summaries(self._summaries.created().read())
        date = utc_date("hour_ts").cast("string")
        is_restated = lit(True) if dates is None else date.isin(list(dates))
        with materialised(
            filter_standard_venues(summaries).to(HOURLY_SUMMARIES_SCHEMA)
        ) as new_summaries:
            combined_df = existing_df.filter(is_restated).union(new_summaries)
            diff_df = (
                combined_df.groupBy(*combined_df.columns)
                .count()
                .filter(col("count") == 1)
            )
            updated_summaries = existing_df.filter(~is_restated).union(new_summaries)
            extents = pages.recompute_extents(
                self._extents(), updated_summaries, diff_df
            )
            weeks = self._summaries.partitions_of(diff_df)
            affected_summaries = updated_summaries.filter(
                self._summaries.partition_name().isin(weeks)
            )
            output_df = affected_summaries.unionByName(
                extents, allowMissingColumns=True
            )
            self._summaries.rewrite(
                lambda _: output_df, [*weeks, NULL_PARTITION], change_id, base_version
            )

    def _last_update(self) -> int:
        """Return the latest summaries version, ignoring purges.

        Purges delete whole series, so they leave no stale pages.
        """
        for version in range(self._summaries.version(), 0, -1):
            (change,) = self._summaries.changes(version - 1, version)
            if not change.change_id.startswith(DELETION_PREFIX):
                return version
        return 0

    def _extents(self) -> DataFrame:
        return self._summaries.read([NULL_PARTITION]).select(
            *pages.EXTENTS_SCHEMA.names
        )

    def _rebuild_stale_pages(self, listed_as: str | None = None) -> None:
        """Apply the latest summaries update to the hourly table, unless already applied."""
        hourly = self._hourly
        summaries_version = self._last_update()
        change_id = f"summaries@{summaries_version}"
        if summaries_version == 0 or hourly.has_applied(change_id):
            return
        hourly_version = hourly.version()
        extents = self._extents()
        if not hourly.partitions() and listed_as is None:
            rebuilt_df = pages.rebuild_stale_pages(
                _select_hourly_summaries(self._summaries.read()), extents
            )
            hourly.rewrite(
                lambda _: with_initial_version(rebuilt_df),
                None,
                change_id,
                hourly_version,
            )
            return

        weeks, any_renumbered = self._stale_weeks(extents)
        rebuilt_df = pages.rebuild_stale_pages(self._summaries.read(weeks), extents)
        # The existing rows of a renumbered series can be in any partition.
        existing_df = hourly.read(None if any_renumbered else weeks)
        stale_df = pages.filter_to_stale_pages(existing_df, extents).withColumn(
            "superseded", lit(True)
        )
        diff_df = reconciled(stale_df, rebuilt_df, existing_df).filter(
            col("change_kind").isNotNull()
        )
        with materialised(diff_df) as changes:
            if listed_as is not None:
                change_feed = build_change_feed(changes).withColumn(
                    "change_id", lit(listed_as)
                )
                self._change_lists.append(change_feed, listed_as)
            keys = changes.select(*SERIES_HOUR_KEY)
            upserts = changes.filter("change_kind != 'delete'")
            weeks = hourly.partitions_of(changes)
            hourly.rewrite(
                lambda df: upsert_by_keys(df, keys, upserts),
                weeks,
                change_id,
                hourly_version,
            )

    def _stale_weeks(self, extents: DataFrame) -> tuple[list[str], bool]:
        """Return the weeks that overlap stale pages, and whether any series was renumbered."""
        start_seconds = unix_seconds(floor_time("first_hour", WEEK))
        end_seconds = unix_seconds("first_hour") + (pages.PAGE_HOURS - 1) * 3600
        week_starts = sequence(
            start_seconds, end_seconds, lit(int(WEEK.total_seconds()))
        )
        weeks_df = (
            pages.stale_pages(extents)
            .select("renumbered", explode_outer(week_starts).alias("start"))
            .withColumn("hour_ts", timestamp_seconds("start"))
        )
        partitions = collect_set(self._hourly.partition_name())
        partitions, any_renumbered = weeks_df.agg(
            partitions, F.max("renumbered")
        ).first()
        return sorted(set(partitions) - {NULL_PARTITION}), bool(any_renumbered)


def _select_hourly_summaries(df: DataFrame) -> DataFrame:
    return df.filter(col("hour_ts").isNotNull()).select(*HOURLY_SUMMARIES_SCHEMA.names)

"""Partitioned Parquet tables with idempotent, crash-recoverable appends and rewrites.

A table is a plain partitioned directory that any Parquet reader can open. Spark's native append
duplicates rows on retry, and its partition overwrite loses a partition if it fails between
dropping and replacing it. Every change is therefore written once, in its final layout, under
``_staging``, committed with a journal entry, and published by renaming its files into place.
Publishing is idempotent: the next job to use the table completes any interrupted publish.

Jobs may stage changes concurrently, but publishing is serialised. Appends never conflict. A
rewrite aborts without modifying the table if one of its partitions changed after it was read;
a row-wise rewrite can instead preserve concurrently appended files.
An external reader may see a partition empty during replacement, but never a mix of two versions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.times import WEEK
from tickloom.schemas import SERIES_KEY, SERIES_HOUR_KEY
from tickloom.sources.files import StorePath
from tickloom.sources.journal import Change, Journal
from tickloom.sources.layouts import TimePartitionedLayout, Layout
from tickloom.sources.parquet import create_parquet_writer

log = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_PARALLEL_FILE_OPS = 8
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class ConcurrentModificationError(RuntimeError):
    """Another job modified rows this job had read. Nothing was committed; retry the operation."""


class Table:
    """A table at ``path``, created on first write. Partition values match their directory names."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, layout: Layout
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.layout = layout
        self._partition = layout.partition()
        self._root = StorePath(spark, path)
        self._journal = Journal(self._root)
        self._published = 0
        # Reject a directory with unrelated content to avoid overwriting it.
        for name in self._root.names():
            if not name.startswith(f"{layout.column}="):
                raise ValueError(
                    f"{path} is not partitioned by {layout.column}: it holds {name}"
                )

    def exists(self) -> bool:
        return self._root.exists()

    def existing(self) -> Table:
        """Return this table, or raise if it is missing so a mistyped path never reads as empty."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self

    def created(self) -> Table:
        """Return this table, creating an empty one if it does not exist."""
        self._root.make_folder()
        return self

    def companion(self, name: str, schema: StructType, layout: Layout) -> Table:
        """Return a metadata table nested in this table's directory, hidden from Parquet readers."""
        return Table(self.spark, str(self._root / f"_{name}" / "table"), schema, layout)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read ``partitions`` without listing others, or by default all of an existing table."""
        while True:
            version = self.version()
            paths = (
                [self.existing().path]
                if partitions is None
                else self._folders(partitions)
            )
            df = self._rows(paths)
            if not any(change.replaced for change in self.changes(version)):
                return df

    def read_series(self, venue: str, symbol: str) -> DataFrame:
        """Read one series in time order. Files are sorted by series, which allows data skipping."""
        df = self.read().filter((col("venue") == venue) & (col("symbol") == symbol))
        return df.orderBy(*self.layout.order)

    def read_appended(self, change_id: str) -> DataFrame:
        """Read the rows added by one append, excluding partitions rewritten since."""
        version = self._journal.number_of(change_id)
        if version is None:
            raise LookupError(f"{self.path} has no change named {change_id}")
        replaced = {
            partition
            for change in self.changes(version)
            for partition in change.replaced
        }
        return self.read_added([self._journal.change(version)], replaced)

    def read_added(
        self, changes: Iterable[Change], excluded: Collection[str] = ()
    ) -> DataFrame:
        """Read the files added by ``changes`` without listing any directory."""
        return self._rows(
            [
                str(self._root / self._folder(partition) / name)
                for change in changes
                for partition, names in change.files.items()
                if partition not in excluded
                for name in names
            ]
        )

    def partitions(self) -> list[str]:
        """List the existing partitions."""
        return [folder.partition("=")[2] for folder in self._root.names()]

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        return coalesce(self._partition.cast("string"), lit(NULL_PARTITION))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition names in ``df``; the layout bounds their number."""
        values_df = df.select(self._partition.alias("value")).distinct()
        names = values_df.select(col("value").cast("string")).collect()
        return sorted(name or NULL_PARTITION for (name,) in names)

    def setting(self, name: str, initial_value: str | None = None) -> str | None:
        """Return a write-once table property, first storing ``initial_value`` if it is unset."""
        file = self._root / "_settings" / name
        if initial_value is not None and not file.exists():
            file.write_text(initial_value)
        return file.read_text() if file.exists() else None

    def version(self) -> int:
        """Return the number of committed changes, after completing any pending publish."""
        head = self._journal.head()
        if head != self._published and not self._journal.is_published(head):
            with self._journal.locked():
                head = self._finish_pending()
        self._published = head
        return head

    def changes(self, after: int, until: int | None = None) -> list[Change]:
        """Return the changes in the version range ``(after, until]``, by default to the latest."""
        last_version = self._journal.head() if until is None else until
        return [
            self._journal.change(version)
            for version in range(after + 1, last_version + 1)
        ]

    def has_changed(
        self, since: int, partitions: Collection[str] | None = None
    ) -> bool:
        """Return whether any of ``partitions`` (default: all) changed after version ``since``."""
        modified = {
            partition
            for change in self.changes(since)
            for partition in change.partitions
        }
        return bool(modified if partitions is None else modified & set(partitions))

    def has_applied(self, change_id: str) -> bool:
        """Return whether a change with this id has been committed."""
        self.version()
        return self._journal.number_of(change_id) is not None

    def cancel(self, change_id: str) -> bool:
        """Block future commits of ``change_id``. Return False if it has already modified rows."""
        self.rewrite(lambda df: df, [], change_id)
        return not self._journal.change(self._journal.number_of(change_id)).partitions

    def append(self, df: DataFrame, change_id: str | None = None) -> str:
        """Append ``df`` unless ``change_id`` is already committed. Return the change id."""
        change_id = change_id or uuid4().hex
        if not self.has_applied(change_id):
            with (self._root / "_staging").working_folder("append") as staging:
                self._commit(
                    Change(change_id, staging.name, [], self._stage(df, staging))
                )
        return change_id

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        change_id: str | None = None,
        since: int | None = None,
        beside_appends: bool = False,
    ) -> None:
        """Overwrite ``partitions`` (default: all) with ``transform`` applied to their rows.

        This is a no-op if ``change_id`` is already committed. A caller that has already read
        those rows should pass the version from before that read as ``since``. With
        ``beside_appends``, rows appended while the rewrite is being staged are preserved as is.
        """
        change_id = change_id or uuid4().hex
        if self.has_applied(change_id):
            return
        since = self.version() if since is None else since
        existing = set(self.partitions())
        df = self.created().read(partitions)
        replaced = existing if partitions is None else existing & set(partitions)
        # Preserving an append that the file listing may already include would duplicate its rows.
        beside_appends = beside_appends and not self.has_changed(since, partitions)

        def resolve_conflicts(staged: Change) -> Change | None:
            if not self.has_changed(since, None if partitions is None else affected):
                return staged
            return staged.keeping(self.changes(since)) if beside_appends else None

        with (self._root / "_staging").working_folder("rewrite") as staging:
            files = (
                self._stage(transform(df), staging)
                if partitions is None or partitions
                else {}
            )
            affected = {*(partitions or ()), *files}
            unread = set(files) & (existing - replaced)
            staged = Change(change_id, staging.name, sorted(replaced), files)
            committed = not unread and self._commit(staged, resolve_conflicts)
        if unread:
            raise ValueError(
                f"the change would overwrite unread partitions {sorted(unread)}"
            )
        if not committed:
            raise ConcurrentModificationError(
                f"another job changed {self.path} during the rewrite"
            )

    def replace(self, df: DataFrame, change_id: str | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.rewrite(lambda _: df, change_id=change_id)

    def _stage(self, df: DataFrame, staging: StorePath) -> dict[str, list[str]]:
        """Write ``df`` to staging in the table's layout and return the file names by partition."""
        column = self.layout.column
        target = staging / "rows"
        # Rebalance to coalesce small partitions and split large ones across tasks.
        rebalanced_df = (
            self._conformed(df)
            .withColumn(column, self._partition)
            .hint("rebalance", column)
        )
        sorted_df = rebalanced_df.sortWithinPartitions(column, *self.layout.order)
        create_parquet_writer(sorted_df).save(
            str(target), partitionBy=column, **_NO_SUCCESS_FILE
        )
        return {
            folder.partition("=")[2]: (target / folder).names()
            for folder in target.names()
        }

    def _commit(
        self,
        change: Change,
        resolve_conflicts: Callable[[Change], Change | None] = lambda change: change,
    ) -> bool:
        with self._journal.locked():
            head = self._finish_pending()
            if self._journal.number_of(change.change_id) is None:
                if (change := resolve_conflicts(change)) is None:
                    return False
                self._journal.commit(head + 1, change)
                self._publish(head + 1, change)
        return True

    def _finish_pending(self) -> int:
        head = self._journal.head()
        if head != self._published and not self._journal.is_published(head):
            log.warning(
                "finishing a change that a stopped job left pending in %s", self.path
            )
            self._publish(head, self._journal.change(head))
        return head

    def _publish(self, version: int, change: Change) -> None:
        staging = self._root / "_staging" / change.staging
        if not staging.exists():
            raise FileNotFoundError(
                f"{staging} is gone, with a change that was not yet published"
            )
        # A retry must not overwrite the partitions again, as they may already hold new files.
        if change.replaced and not (staging / "overwritten").exists():
            for partition, names in change.kept.items():
                folder = self._folder(partition)
                _move_files(names, self._root / folder, staging / "rows" / folder)
            self._overwrite_partitions(change)
            (staging / "overwritten").make_folder()

        def publish_partition(partition: str) -> None:
            folder = self._folder(partition)
            source = staging / "rows" / folder
            target = self._root / folder
            if target.exists():
                names = [
                    *change.kept.get(partition, ()),
                    *change.files.get(partition, ()),
                ]
                _move_files(names, source, target)
            else:
                source.move_to(target)

        _run_in_parallel(publish_partition, change.partitions)
        self._journal.mark_published(version, change)
        self._published = version
        log.info("published %s to %s", change.staging, self.path)

    def _overwrite_partitions(self, change: Change) -> None:
        """Truncate the replaced partitions before their staged files are moved in."""
        column = self.layout.column
        empty_df = self._rows([])
        partitioned_df = empty_df.withColumn(column, self._partition)

        def truncate_partition(partition: str) -> None:
            # Write an empty file only if the partition stays empty, so readers can infer a schema.
            has_new_files = partition in change.files
            writer = (
                partitioned_df.write.partitionBy(column)
                if has_new_files
                else empty_df.write
            )
            writer = writer.options(partitionOverwriteMode="static", **_NO_SUCCESS_FILE)
            writer.parquet(str(self._root / self._folder(partition)), mode="overwrite")

        _run_in_parallel(truncate_partition, change.replaced)

    def _folder(self, partition: str) -> str:
        return f"{self.layout.column}={partition}"

    def _folders(self, partitions: Collection[str]) -> list[str]:
        """Return the directory paths of ``partitions``, skipping any that do not exist."""
        existing = (
            sorted(set(partitions) & set(self.partitions())) if partitions else []
        )
        return [str(self._root / self._folder(partition)) for partition in existing]

    def _rows(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._conformed(self.spark.range(0).limit(0))
        schema = schemas.build_schema(
            self.schema, **{self.layout.column: self.layout.kind}
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).drop(self.layout.column)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Select and cast ``df`` to the table schema, filling missing columns with nulls."""
        quoted_names = {name: f"`{name}`" for name in df.columns}
        return df.selectExpr(
            [
                f"CAST({quoted_names.get(column.name, 'NULL')} AS {column.dataType.simpleString()})"
                f" AS `{column.name}`"
                for column in self.schema
            ]
        )


def tick_table(spark: SparkSession, path: str) -> Table:
    """Return a tick table partitioned by the UTC date of ``ts`` and sorted by series and time."""
    return Table(
        spark,
        path,
        schemas.STORED_TICKS_SCHEMA,
        TimePartitionedLayout("tick_date", "ts", (*SERIES_KEY, "ts")),
    )


def series_table(
    spark: SparkSession, path: str, schema: StructType = schemas.VERSIONED_HOURLY_SCHEMA
) -> Table:
    """Return an hourly series table partitioned by week and sorted by series and time.

    New ticks affect recent hours, so updates do not rewrite older partitions.
    """
    return Table(
        spark,
        path,
        schema,
        TimePartitionedLayout("week", "hour_ts", SERIES_HOUR_KEY, WEEK),
    )


def _move_files(names: Iterable[str], source: StorePath, target: StorePath) -> None:
    """Move files from ``source`` to ``target``, skipping any that already exist there."""
    for name in names:
        with suppress(FileExistsError):
            (source / name).move_to(target / name)


def _run_in_parallel(action: Callable[[str], None], names: Collection[str]) -> None:
    with ThreadPoolExecutor(_MAX_PARALLEL_FILE_OPS) as pool:
        list(pool.map(action, names))

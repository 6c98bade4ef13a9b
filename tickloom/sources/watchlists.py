"""A versioned watchlist that can be updated while streams are reading it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import SERIES_KEY, WATCHLIST_SCHEMA
from tickloom.sources.files import StorePath
from tickloom.sources.layouts import UnpartitionedLayout
from tickloom.sources.tables import Table


class StoredWatchlist:
    """A watchlist stored at ``path`` as a sequence of snapshots, versioned from 1.

    Each update atomically adds a full snapshot without modifying earlier files, so a running
    batch keeps the version it started with and never sees a partial update.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._root = StorePath(spark, path)
        self._versions = Table(
            spark,
            f"{path}/_versions/table",
            WATCHLIST_SCHEMA,
            UnpartitionedLayout(SERIES_KEY),
        )

    def exists(self) -> bool:
        return self._versions.version() > 0

    def publish(self, entries_df: DataFrame, change_id: str | None = None) -> None:
        """Publish ``entries_df`` (possibly empty) as the next version, once per ``change_id``."""
        if self._root.names():
            raise ValueError(
                f"{self._root} holds a plain table, whose readers would miss the edit"
            )
        self._versions.append(entries_df.select(*SERIES_KEY).distinct(), change_id)

    def current(self) -> tuple[int, DataFrame]:
        """Return the latest version number and its entries."""
        version = self._versions.version()
        if version == 0:
            raise FileNotFoundError(
                f"no watchlist has been published at {self._versions.path}"
            )
        return version, self._versions.read_added(
            self._versions.changes(version - 1, version)
        )


# A static DataFrame, a versioned watchlist, or a callable that loads the current entries.
Watchlist = DataFrame | StoredWatchlist | Callable[[], DataFrame]


def get_current_entries(watchlist: Watchlist) -> tuple[int | None, DataFrame]:
    """Return the watchlist's version (None if unversioned) and its current entries."""
    if isinstance(watchlist, StoredWatchlist):
        return watchlist.current()
    return None, watchlist if isinstance(watchlist, DataFrame) else watchlist()

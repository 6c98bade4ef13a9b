"""Table layouts that define partitioning and the sort order within files.

No layout partitions by symbol, so the partition count depends only on the date range. The number
of files per partition grows with data volume.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, IntegerType

from tickloom.functions.times import DAY, floor_time, utc_date


@dataclass(frozen=True)
class TimePartitionedLayout:
    """A layout with one partition per day (or longer period) of ``time``, keyed by start date."""

    column: str
    time: str
    order: tuple[str, ...]
    period: timedelta = DAY

    kind = DateType()

    def partition(self) -> Column:
        return utc_date(floor_time(self.time, self.period))


@dataclass(frozen=True)
class UnpartitionedLayout:
    """A single-partition layout for tables with a few rows per series, usually updated together."""

    order: tuple[str, ...]

    column = "part"
    kind = IntegerType()

    def partition(self) -> Column:
        return lit(0)


Layout = TimePartitionedLayout | UnpartitionedLayout

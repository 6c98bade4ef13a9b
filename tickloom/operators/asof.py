"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from tickloom.functions.times import to_micros, micros_between
from tickloom.operators.ordered import BLOCK_ROWS, with_preceding_max, with_row_ids


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Join each left row to the latest right row with the same key, at most ``tolerance`` older.

    Right columns are null if there is no match. Timestamp ties are broken by the other right
    columns, in order, keeping the greatest. The inputs must share no column names except ``key``.

    To avoid generating candidate pairs, both sides are unioned into one timeline per key, which
    is scanned in blocks.
    """
    right_columns = [
        right_time,
        *(name for name in right.columns if name not in (*key, right_time)),
    ]
    right_events_df = right.dropna(subset=[*key, right_time]).select(
        *key,
        col(right_time).alias("_at"),
        lit(False).alias("_is_left"),
        struct(*right_columns).alias("_offer"),
    )
    # Rows with a null join key never match and cannot be split into blocks.
    has_key = reduce(and_, map(isnotnull, key))
    left_events_df = left.filter(has_key).withColumns(
        {"_at": col(left_time), "_is_left": lit(True)}
    )
    timeline_df = with_row_ids(
        left_events_df.unionByName(right_events_df, allowMissingColumns=True)
    )

    latest = col("_latest")
    is_within_tolerance = micros_between(latest[right_time], left_time) <= to_micros(
        tolerance
    )
    return (
        with_preceding_max(
            timeline_df,
            key,
            ["_at", "_is_left", "_id"],
            "_offer",
            "_latest",
            block_rows,
        )
        .filter("_is_left")
        .withColumn("_latest", when(is_within_tolerance, latest))
        .select(*left.columns, "_latest.*")
        .unionByName(left.filter(~has_key), allowMissingColumns=True)
    )

"""Partition all-pairs comparisons between groups of any size into tiles that each fit one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickloom.operators.keyed import prepare_for_skew_join

TILE_COLUMNS = ("tile_row", "tile_column")


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hash_cols: Sequence[str],
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_COLUMNS`` to both sides, for a join or cogroup on those columns and ``keys``.

    Each side of a group is salted with a hash of ``hash_cols`` into buckets of about ``tile_rows``
    rows, then replicated for every bucket of the other side. Each left/right row pair in a group
    therefore appears in exactly one tile. Groups missing from either side are dropped.
    """
    row, column = TILE_COLUMNS

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(ceil(count("*") / tile_rows).alias(output_col))

    grid = prepare_for_skew_join(
        count_buckets(left, row).join(count_buckets(right, column), list(keys))
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.join(grid, list(keys)).withColumn(
            salt_col, pmod(xxhash64(*hash_cols), col(salt_col))
        )
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        # Re-alias the columns to avoid self-join ambiguity, as both sides may share a source table.
        return replicated.toDF(*replicated.columns)

    return salt_and_replicate(left, row, column), salt_and_replicate(right, column, row)

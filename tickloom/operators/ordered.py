"""Order-dependent operations that scale to arbitrarily large groups.

A window function processes each group in a single task. To avoid that skew, large groups are
first split into contiguous blocks. Windows run per block, and only per-block aggregates are
combined across the group. Keys must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    struct,
    zeroifnull,
)

from tickloom.operators.blocks import (
    BLOCK_ROWS,
    distinct_in_blocks,
    with_block_ids,
    with_row_ids,
)
from tickloom.sources.scratch import materialise

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def distinct_with_next(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the distinct ``key_cols`` and ``order_cols`` rows with the next row's order values.

    The next values are added as the struct ``output_col``, which is null for each key's last row.
    """
    next_row = lead(struct(*order_cols)).over(
        Window.partitionBy(*key_cols, "_block").orderBy(*order_cols)
    )
    return distinct_in_blocks(df, key_cols, order_cols, block_rows).select(
        *key_cols, *order_cols, coalesce(next_row, "_next_block").alias(output_col)
    )


def with_preceding_max(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``output_col``, the maximum of ``value_col`` over preceding rows with the same key."""
    blocks_df = with_block_ids(df, key_cols, order_cols, block_rows)
    preceding_window = (
        Window.partitionBy(*key_cols, "_block")
        .orderBy(*order_cols)
        .rowsBetween(*_PRECEDING_ROWS)
    )
    return (
        blocks_df.withColumn(output_col, F.max(value_col).over(preceding_window))
        .join(
            _aggregate_preceding_blocks(blocks_df, key_cols, F.max, value_col),
            [*key_cols, "_block"],
            "left",
        )
        .select(*df.columns, greatest(output_col, "_carried").alias(output_col))
    )


def with_preceding_sum(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    weight: Column,
    output_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over preceding rows with the same key."""
    blocks_df = with_block_ids(df, key_cols, order_cols, block_rows)
    preceding_window = (
        Window.partitionBy(*key_cols, "_block")
        .orderBy(*order_cols)
        .rowsBetween(*_PRECEDING_ROWS)
    )
    return (
        blocks_df.withColumn(output_col, F.sum(weight).over(preceding_window))
        .join(
            _aggregate_preceding_blocks(blocks_df, key_cols, F.sum, weight),
            [*key_cols, "_block"],
            "left",
        )
        .select(
            *df.columns,
            (zeroifnull(output_col) + zeroifnull("_carried")).alias(output_col)
        )
    )


def with_row_number(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a 1-based row number per key, ascending by ``order_cols`` with nulls last."""
    nulls_last_order = [
        expr for column in order_cols for expr in (isnull(column), column)
    ]
    counted_df = with_preceding_sum(
        with_row_ids(df),
        key_cols,
        [*nulls_last_order, "_id"],
        lit(1),
        "_before",
        block_rows,
    )
    return counted_df.select((col("_before") + 1).alias(output_col), *df.columns)


def find_constant_runs(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    min_length: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find maximal runs of at least ``min_length`` consecutive rows with equal ``value_cols``.

    Returns the key, a 1-based ``run_no``, the ``first`` and ``last`` value of the leading order
    column, the run's ``length`` and its values. Ties in ``order_cols`` are broken by
    ``value_cols``, and rows that match on both are deduplicated.
    """
    order_cols = [*order_cols, *value_cols]
    value_struct = struct(*value_cols)
    block_window = Window.partitionBy(*key_cols, "_block").orderBy(*order_cols)
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Each flag is null when the adjacent row falls outside the block.
    boundary_flags = {
        "_starts": value_struct != lag(value_struct).over(block_window),
        "_ends": value_struct != lead(value_struct).over(block_window),
    }
    is_block_edge = isnull("_starts") | isnull("_ends")
    segments_df = materialise(
        distinct_in_blocks(df, key_cols, order_cols, block_rows)
        .withColumns(boundary_flags)
        .filter(is_block_edge | ~col("_starts") | ~col("_ends") | lit(min_length < 2))
        .withColumn(
            "_piece", count_if(coalesce("_starts", lit(True))).over(cumulative_window)
        )
        .groupBy(*key_cols, "_block", "_piece", *value_cols)
        .agg(
            F.min(order_cols[0]).alias("first"),
            F.max(order_cols[0]).alias("last"),
            count("*").alias("length"),
            F.max(is_block_edge).alias("_at_edge"),
        )
        .filter(col("_at_edge") | (col("length") >= min_length))
        .withColumn("_start", struct("_block", "_piece"))
    )

    # Only a block's first segment can continue a run, by extending the previous block's last one.
    key_window = Window.partitionBy(*key_cols).orderBy("_block", "_piece")
    continues_run = (col("_piece") == 1) & value_struct.eqNullSafe(
        lag(value_struct).over(key_window)
    )
    merged_runs_df = (
        segments_df.filter("_at_edge")
        .withColumn("_run", count_if(~continues_run).over(key_window))
        .groupBy(*key_cols, "_run", *value_cols)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
            F.min("_start").alias("_start"),
        )
        .filter(col("length") >= min_length)
        .drop("_run")
    )
    runs_df = merged_runs_df.unionByName(
        segments_df.filter(~col("_at_edge")).select(*merged_runs_df.columns)
    )
    return with_preceding_sum(
        runs_df, key_cols, ["_start"], lit(1), "_before", block_rows
    ).select(
        *key_cols,
        (col("_before") + 1).alias("run_no"),
        "first",
        "last",
        "length",
        *value_cols
    )


def _aggregate_preceding_blocks(
    blocks_df: DataFrame,
    key_cols: Sequence[str],
    agg_func: Callable[..., Column],
    value_col: Column | str,
) -> DataFrame:
    """For each block, aggregate ``value_col`` over the preceding blocks with the same key.

    The result has at most two rows per split point, so it is small enough to broadcast.
    """
    preceding_window = (
        Window.partitionBy(*key_cols).orderBy("_block").rowsBetween(*_PRECEDING_ROWS)
    )
    return broadcast(
        blocks_df.filter(col("_block").isNotNull())
        .groupBy(*key_cols, "_block")
        .agg(agg_func(value_col).alias("_own"))
        .select(
            *key_cols,
            "_block",
            agg_func("_own").over(preceding_window).alias("_carried")
        )
    )

"""Range partitioning of large groups into blocks, so that a window need not hold a whole group.

Block boundaries are randomly sampled rows, so they adapt to skew, whether it is in one key, one
hour or one timestamp. Sampling only balances the load: no rows are dropped, and results do not
depend on it. The sample is materialised before use, so a retried task sees the same boundaries.
Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    rand,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.functions.binding import prevent_inlining
from tickloom.sources.scratch import materialise

BLOCK_ROWS = 50_000
# Caps the broadcast size. Larger inputs get larger blocks rather than more blocks.
MAX_BOUNDARIES = 65_535


def with_block_ids(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a per-key ``_block`` id that increases with ``order_by`` about every ``block_rows`` rows.

    It is null for keys that are not split. Rows that tie on ``order_by`` share a block;
    distinguish duplicates with ``with_row_ids``, or drop them with ``distinct_in_blocks``.
    """
    sortable_df = df.withColumn("_place", _place(order_by))
    assigned_df = _assign_blocks(
        sortable_df, _sample_boundaries(sortable_df, key, block_rows), key
    )
    return assigned_df.select(*df.columns, "_block")


def distinct_in_blocks(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return distinct ``key`` and ``order_by`` values with their ``_block``, in a single shuffle.

    ``_next_block`` holds the ``order_by`` values at which the next block starts.

    Deduplication compares adjacent rows in each sorted block. A heavily duplicated row is almost
    certain to be sampled as a boundary, in which case only the boundary row is shuffled.
    """
    sortable_df = df.select(*key, _place(order_by).alias("_place"))
    boundaries_df = _sample_boundaries(sortable_df, key, block_rows)
    boundary_rows_df = boundaries_df.select(
        *key, posexplode("_cuts").alias("_index", "_place")
    ).withColumns(
        {
            "_block": col("_index") + 1,
            "_next_block": lead("_place").over(
                Window.partitionBy(*key).orderBy("_index")
            ),
        }
    )
    interior_rows_df = (
        _assign_blocks(sortable_df, boundaries_df, key)
        .filter("NOT get(_cuts, _block - 1) <=> _place")
        .withColumn("_next_block", expr("get(_cuts, _block)"))
    )

    columns = [*key, "_place.*", "_block", "_next_block"]
    sort_key = _place(order_by)
    previous_sort_key = lag(sort_key).over(
        Window.partitionBy(*key, "_block").orderBy(*order_by)
    )
    return (
        interior_rows_df.select(columns)
        .unionByName(boundary_rows_df.select(columns))
        .withColumn("_is_copy", sort_key.eqNullSafe(previous_sort_key))
        .filter(~col("_is_copy"))
        .drop("_is_copy")
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``_id`` as a final tie-breaker, so duplicates can be split across blocks.

    The result is materialised so that ids are stable across task retries.
    """
    return materialise(df.withColumn("_id", monotonically_increasing_id()))


def _place(order_by: Sequence[Column | str]) -> Column:
    return struct(
        *(
            column if isinstance(column, str) else column.alias(f"_part{index}")
            for index, column in enumerate(order_by)
        )
    )


def _sample_boundaries(
    sortable_df: DataFrame, key: Sequence[str], block_rows: int
) -> DataFrame:
    """Sample a sorted array of boundaries for each split key; each boundary starts a new block."""
    return materialise(
        sortable_df.select(*key, "_place", rand(seed=0).alias("_draw"))
        .filter(col("_draw") < 1 / block_rows)
        .orderBy("_draw")
        .limit(MAX_BOUNDARIES)
        .groupBy(*key)
        .agg(sort_array(collect_set("_place")).alias("_cuts"))
    )


def _assign_blocks(
    sortable_df: DataFrame, boundaries_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the key's boundaries as ``_cuts``, and the count at or before each row as ``_block``."""
    (max_boundary_count,) = boundaries_df.select(F.max(size("_cuts"))).first()
    if max_boundary_count is None:
        null_boundaries = lit(None).cast(boundaries_df.schema["_cuts"].dataType)
        return sortable_df.withColumns(
            {"_cuts": null_boundaries, "_block": lit(None).cast("int")}
        )

    assigned_df = sortable_df.join(broadcast(boundaries_df), list(key), "left")
    assigned_df = assigned_df.withColumn("_block", when(col("_cuts").isNotNull(), 0))
    # A binary search, unrolled so that it stays inside whole-stage code generation.
    for power in reversed(range(max_boundary_count.bit_length())):
        step = 2**power
        should_advance = f"get(_cuts, _block + {step - 1}) <= _place"
        assigned_df = assigned_df.withColumn(
            "_block", expr(f"_block + IF({should_advance}, {step}, 0)")
        )
    return assigned_df.withColumn("_block", prevent_inlining(col("_block")))

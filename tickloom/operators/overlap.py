"""Exact set-overlap join: find pairs of owners that share at least a given number of items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tickloom.operators.keyed import prepare_for_skew_join
from tickloom.sources.scratch import materialise


def find_overlapping_pairs(
    owner_items_df: DataFrame,
    scope: Sequence[str],
    owner_col: str,
    item_cols: Sequence[str],
    min_shared: int,
    holders_per_task: int = 200,
) -> DataFrame:
    """Find the pairs ``owner_a < owner_b`` that share at least ``min_shared`` items per scope.

    Returns each pair's ``shared_count`` and the ``first`` and ``last`` value of the leading item
    column. ``owner_items_df`` must have non-null scope, owner and item columns; duplicate rows
    count once.

    A self-join on item would be quadratic in the number of owners per item. Two exact
    optimisations avoid that. First, items with the same owner set are merged into one weighted
    bundle, so long duplicated sequences are joined only once. Second, each owner's most frequent
    items, too few to reach ``min_shared`` on their own, are excluded from candidate generation
    and used only for verification (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
    """
    scope = list(scope)
    owner_bundles_df = _group_items_by_owner_set(
        owner_items_df.withColumnRenamed(owner_col, "owner"), scope, list(item_cols)
    )
    bundle_key = [*scope, "bundle"]
    measure_cols = ["weight", "first", "last"]

    # The rank limit is applied before the shuffle, so no task receives all of an owner's bundles.
    frequency_window = Window.partitionBy(*scope, "owner").orderBy(
        desc("holders"), "bundle"
    )
    frequent_df = (
        owner_bundles_df.withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") < min_shared)
        .withColumn("weight_so_far", F.sum("weight").over(frequency_window))
        .filter(col("weight_so_far") < min_shared)
        .select(*owner_bundles_df.columns)
    )
    frequent_df = materialise(frequent_df)
    prefix_df = owner_bundles_df.join(frequent_df, [*bundle_key, "owner"], "left_anti")

    def select_join_side(
        df: DataFrame, owner_alias: str, *extra_cols: str
    ) -> DataFrame:
        return df.select(*bundle_key, col("owner").alias(owner_alias), *extra_cols)

    # Salt the join key so that a bundle with many owners is split across tasks.
    num_salts = ceil(col("holders") / holders_per_task)
    num_partitions = owner_items_df.sparkSession.sparkContext.defaultParallelism
    salted_df = prefix_df.withColumn("salt", pmod(xxhash64("owner"), num_salts))
    replicated_df = prefix_df.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    candidates_df = materialise(
        select_join_side(salted_df, "owner_a", "salt", *measure_cols)
        .repartition(num_partitions, *bundle_key, "salt")
        .join(
            select_join_side(replicated_df, "owner_b", "salt").hint("merge"),
            [*bundle_key, "salt"],
        )
        .filter(col("owner_a") < col("owner_b"))
        .transform(_totals, scope)
    )

    def match_frequent_bundles(
        owner_alias: str, other_alias: str, other_bundles_df: DataFrame
    ) -> DataFrame:
        return (
            candidates_df.select(*scope, "owner_a", "owner_b")
            .join(
                select_join_side(frequent_df, owner_alias, *measure_cols),
                [*scope, owner_alias],
            )
            .join(
                select_join_side(other_bundles_df, other_alias),
                [*bundle_key, other_alias],
                "left_semi",
            )
            .drop("bundle")
        )

    return (
        candidates_df.unionByName(
            match_frequent_bundles("owner_a", "owner_b", owner_bundles_df)
        )
        .unionByName(match_frequent_bundles("owner_b", "owner_a", prefix_df))
        .transform(_totals, scope)
        .filter(col("weight") >= min_shared)
        .withColumnRenamed("weight", "shared_count")
    )


def _group_items_by_owner_set(
    owner_items_df: DataFrame, scope: list[str], item_cols: list[str]
) -> DataFrame:
    """Bundle shared items that have the same owner set, returning one row per owner and bundle.

    Owner sets are identified by a 128-bit fingerprint, so they are never collected into one row.
    """
    # Most items have a single owner. Two hashes per row are enough to filter those out.
    hashed_df = owner_items_df.withColumn("item_hash", xxhash64(*scope, *item_cols))
    owner_hash = xxhash64("owner")
    shared_hashes_df = materialise(
        hashed_df.groupBy("item_hash")
        .agg((F.min(owner_hash) < F.max(owner_hash)).alias("is_shared"))
        .filter("is_shared")
    )
    owner_items_df = materialise(
        hashed_df.join(shared_hashes_df, "item_hash", "left_semi")
        .drop("item_hash")
        .distinct()
    )
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(half), "owner")).alias(half) for half in ("high", "low"))
    )
    bundles_df = (
        owner_items_df.groupBy(*scope, *item_cols)
        .agg(count("*").alias("holders"), fingerprint.alias("fingerprint"))
        .filter(col("holders") > 1)
        .groupBy(*scope, "holders", "fingerprint")
        .agg(
            F.min(struct(*item_cols)).alias("bundle"),
            count("*").alias("weight"),
            F.min(item_cols[0]).alias("first"),
            F.max(item_cols[0]).alias("last"),
        )
        .drop("fingerprint")
    )
    representatives_df = prepare_for_skew_join(bundles_df.select("*", "bundle.*"))
    return materialise(
        owner_items_df.join(representatives_df, [*scope, *item_cols]).drop(*item_cols)
    )


def _totals(pairs: DataFrame, scope: list[str]) -> DataFrame:
    return pairs.groupBy(*scope, "owner_a", "owner_b").agg(
        F.sum("weight").alias("weight"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )

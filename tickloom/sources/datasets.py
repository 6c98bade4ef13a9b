"""Loaders for input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom import schemas

SCHEMAS = {
    "ticks": schemas.TICKS_SCHEMA,
    "spot_polls": schemas.POLLS_SCHEMA,
    "perp_polls": schemas.POLLS_SCHEMA,
    "quote_replies": schemas.QUOTE_REPLIES_SCHEMA,
    "trade_replies": schemas.TRADE_REPLIES_SCHEMA,
    "hourly_prices": schemas.VERSIONED_HOURLY_SCHEMA,
    "watchlist": schemas.WATCHLIST_SCHEMA,
    "markets": schemas.MARKETS_SCHEMA,
    "key_lists": schemas.KEY_LISTS_SCHEMA,
    "tick_corrections": schemas.TICK_CORRECTIONS_SCHEMA,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_polls(spark: SparkSession, data_dir: str, venue: str) -> DataFrame:
    """Load a venue's raw polls, repartitioning if there are fewer input files than cores.

    Response bodies compress well and are slow to parse, so Spark's size-based file splits can
    assign far too much work to a single task.
    """
    polls_df = load(spark, data_dir, f"{venue}_polls")
    parallelism = spark.sparkContext.defaultParallelism
    if len(polls_df.inputFiles()) >= parallelism:
        return polls_df
    return polls_df.repartition(parallelism)


def load_keys(
    spark: SparkSession, data_dir: str, list_name: str, key_column: str
) -> DataFrame:
    """Load a named key list as a DataFrame containing only ``key_column``."""
    return (
        load(spark, data_dir, "key_lists")
        .filter(col("list_name") == list_name)
        .select(key_column)
    )

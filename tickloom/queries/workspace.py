"""Scratch tables for running jobs without modifying the input data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import VENUES
from tickloom.sources.datasets import load, load_polls
from tickloom.sources.scratch import create_scratch_dir
from tickloom.sources.tables import Table, series_table, tick_table


def create_tick_table(spark: SparkSession) -> Table:
    """Create an empty scratch tick table."""
    return tick_table(spark, create_scratch_dir(spark, "ticks"))


def create_hourly_table(spark: SparkSession) -> Table:
    """Create an empty scratch hourly table."""
    return series_table(spark, create_scratch_dir(spark, "hourly"))


def stored_ticks(spark: SparkSession, data_dir: str) -> Table:
    """Create a scratch tick table seeded from ``ticks``."""
    table = create_tick_table(spark)
    table.append(load(spark, data_dir, "ticks"))
    return table


def create_seeded_hourly_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a scratch hourly table seeded from ``hourly_prices``, including superseded rows."""
    table = create_hourly_table(spark)
    table.append(load(spark, data_dir, "hourly_prices"))
    return table


def load_venue_polls(
    spark: SparkSession, data_dir: str, *venues: str
) -> dict[str, DataFrame]:
    """Load raw polls for the given venues (all by default), keyed by venue."""
    return {venue: load_polls(spark, data_dir, venue) for venue in venues or VENUES}

"""Load training-data tables from a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table for expensive per-row work, repartitioning if it has fewer files than cores."""
    df = load(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return df if len(df.inputFiles()) >= parallelism else df.repartition(parallelism)

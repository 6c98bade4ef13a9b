"""Export the hourly table as one folder per series, for file-based consumers.

Folder names are derived from the venue and symbol but never parsed back. The original values are
stored in the files, so empty, numeric-looking and non-ASCII symbols round-trip unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickloom.functions.names import folder_name
from tickloom.plans.hourly import current_rows
from tickloom.schemas import HOURLY_SCHEMA, SERIES_KEY
from tickloom.session import overridden
from tickloom.sources.files import StorePath

_PARTITION_COLUMNS = {"venue_folder": "venue", "symbol_folder": "symbol"}
_EXPORT_ENTRY_PREFIXES = ("venue_folder=", "_SUCCESS", "._SUCCESS.crc", "_temporary")


def export_series(hourly_df: DataFrame, path: str) -> None:
    """Write the current rows of each series in time order, overwriting any previous export.

    Raises ``ValueError`` if ``path`` contains anything other than an export.
    """
    for name in StorePath(hourly_df.sparkSession, path).names(hidden=True):
        if not name.startswith(_EXPORT_ENTRY_PREFIXES):
            raise ValueError(f"{path} is not an export: it holds {name}")
    num_partitions = hourly_df.sparkSession.sparkContext.defaultParallelism
    (
        current_rows(hourly_df)
        .select(*HOURLY_SCHEMA.names)
        .repartition(num_partitions, *SERIES_KEY)
        .withColumns(
            {
                folder: folder_name(col(name))
                for folder, name in _PARTITION_COLUMNS.items()
            }
        )
        .sortWithinPartitions(*_PARTITION_COLUMNS, "hour_ts")
        .write.option("partitionOverwriteMode", "static")
        .parquet(path, mode="overwrite", partitionBy=list(_PARTITION_COLUMNS))
    )


def read_exported(spark: SparkSession, path: str, venue: str, symbol: str) -> DataFrame:
    """Read one exported series from its partition folder, without listing the others."""
    folder_names = (
        spark.range(1).select(folder_name(lit(venue)), folder_name(lit(symbol))).first()
    )
    partition_path = "/".join(
        f"{column}={name}"
        for column, name in zip(_PARTITION_COLUMNS, folder_names, strict=True)
    )
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{path}/{partition_path}")


def describe_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export and return each series' time range and its total and priced hour counts."""
    # Limit file listing parallelism; by default Spark would start one task per folder.
    parallelism = spark.sparkContext.defaultParallelism
    with overridden(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        exported_df = (
            spark.read.schema(HOURLY_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(path)
        )
    return exported_df.groupBy(*SERIES_KEY).agg(
        count("*").alias("hour_count"),
        F.min("hour_ts").alias("first_hour"),
        F.max("hour_ts").alias("last_hour"),
        count("last_price").alias("priced_hours"),
    )

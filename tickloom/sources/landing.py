"""Read and write poller responses in landing directories, as JSON Lines or Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Parse landing timestamps without an offset as UTC, regardless of the session time zone.
_READ_OPTIONS = {"timeZone": "UTC", "recursiveFileLookup": "true"}
# By default, a file stream skips files modified over a week before the latest file it has seen.
_NO_AGE_LIMIT = {"maxFileAge": "3650000d"}
# Spark's default format would truncate timestamps to milliseconds.
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_landing_files(
    spark: SparkSession, landing_dir: str, schema: StructType, file_format: str = "json"
) -> DataFrame:
    """Read all files in a landing directory. Malformed JSON lines yield nulls instead of errors."""
    return spark.read.load(landing_dir, file_format, schema, **_READ_OPTIONS)


def stream_landing_files(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    file_format: str = "json",
    max_batch_bytes: int | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Stream landing files of any age, limiting each micro-batch to ``max_batch_bytes``.

    Every micro-batch lists the entire directory. To keep listing fast, set ``archive_dir`` so
    that Spark archives processed files there.
    """
    reader = spark.readStream.options(**_READ_OPTIONS, **_NO_AGE_LIMIT)
    if archive_dir is not None:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=archive_dir)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.load(landing_dir, file_format, schema)


def land(df: DataFrame, landing_dir: str, file_format: str = "json") -> None:
    """Append ``df`` to a landing directory as new files."""
    df.write.save(landing_dir, file_format, "append", **_WRITE_OPTIONS)

"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import StorePath
from tickloom.sources.parquet import create_parquet_writer


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return str(_get_scratch_root(spark).session_folder(label))


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield an empty directory on shared storage and delete it on exit unless the block raises."""
    with _get_scratch_root(spark).working_folder(label) as scratch_dir:
        yield str(scratch_dir)


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This evaluates the DataFrame once, truncates its lineage, and gives the optimiser accurate
    size statistics, so the result is broadcast only if it is actually small.
    """
    return _write_and_read_back(rows, create_scratch_dir(rows.sparkSession, "rows"))


@contextmanager
def materialised(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialise``, but delete the files after the block, as long-lived streams require."""
    with working_folder(rows.sparkSession, "rows") as scratch_dir:
        yield _write_and_read_back(rows, scratch_dir)


def _write_and_read_back(rows: DataFrame, empty_dir: str) -> DataFrame:
    # Spark chooses broadcast joins by file size, so heavy compression would understate the data.
    create_parquet_writer(rows).save(empty_dir, mode="append", compression="snappy")
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_dir)


def _get_scratch_root(spark: SparkSession) -> StorePath:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return StorePath(spark, checkpoint_dir) / "tickloom"

"""Replay historical data through a streaming job for testing or backfills."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, width_bucket
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.files import StorePath
from tickloom.sources.landing import stream_landing_files
from tickloom.sources.parquet import create_parquet_writer
from tickloom.sources.scratch import create_scratch_dir, working_folder
from tickloom.streaming.runner import Schedule

StartJob = Callable[[dict[str, DataFrame], Schedule], StreamingQuery]


class ReplayDeliveries:
    """Replay input staged by ``delivery`` number, with one landing folder per table."""

    def __init__(self, tables: Mapping[str, DataFrame], delivery: Column, folder: str):
        self._spark = next(iter(tables.values())).sparkSession
        self._schemas = {name: df.schema for name, df in tables.items()}
        root = StorePath(self._spark, folder)
        self._waiting = root / "waiting"
        self._landed = root / "landed"
        self.folders = {name: str(self._landed / name) for name in tables}
        for name, df in tables.items():
            writer = create_parquet_writer(
                df.withColumn("delivery", delivery)
            ).partitionBy("delivery")
            writer.save(str(self._waiting / name), compression="snappy")
            (self._landed / name).make_folder()

    def streams(self) -> dict[str, DataFrame]:
        """Return a streaming DataFrame for each table's landing folder."""
        return {
            name: stream_landing_files(
                self._spark, folder, self._schemas[name], "parquet"
            )
            for name, folder in self.folders.items()
        }

    def land(self, delivery_number: int) -> None:
        """Move one delivery's Parquet files into the landing folders, atomically per table."""
        partition_dir = f"delivery={delivery_number}"
        for name in self.folders:
            if (self._waiting / name / partition_dir).exists():
                (self._waiting / name / partition_dir).move_to(
                    self._landed / name / partition_dir
                )


def replay(
    tables: Mapping[str, DataFrame],
    start_job: StartJob,
    order: str = "landed_at",
    num_deliveries: int = 3,
) -> None:
    """Replay all rows of ``tables``, unchanged, through ``start_job(streams, schedule)``.

    Rows are split into ``num_deliveries`` consecutive ranges of the ``order`` column. After each
    delivery lands, the job restarts from its checkpoint and processes all available data.
    """
    spark = next(iter(tables.values())).sparkSession
    delivery = _assign_delivery_number(tables.values(), order, num_deliveries)
    schedule = _create_temp_schedule(spark)
    with working_folder(spark, "replay") as folder:
        deliveries = ReplayDeliveries(tables, delivery, folder)
        streams = deliveries.streams()
        for delivery_number in range(1, num_deliveries + 1):
            deliveries.land(delivery_number)
            start_job(streams, schedule).awaitTermination()


def _assign_delivery_number(
    tables: Iterable[DataFrame], order: str, num_deliveries: int
) -> Column:
    """Assign each row to an equal-width bucket of ``order``, or the last bucket if undefined."""
    order_value = col(order).cast("double")
    values_df = reduce(DataFrame.union, (df.select(order) for df in tables))
    low, high = values_df.select(F.min(order_value), F.max(order_value)).first()
    bucket = width_bucket(
        order_value, lit(low or 0.0), lit(high or 0.0), num_deliveries
    )
    return least(bucket, lit(num_deliveries))


def _create_temp_schedule(spark: SparkSession) -> Schedule:
    settings = {
        # Every partition commits its state in every batch, so use only one partition per core.
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        # Evict expired state with the next delivery instead of in a separate no-data batch.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    return Schedule(
        create_scratch_dir(spark, "checkpoint"), every=None, settings=settings
    )

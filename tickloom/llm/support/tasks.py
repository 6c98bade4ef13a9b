"""Run vectorised code in Spark tasks and materialise intermediate results on shared storage."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tickloom
from tickloom.session import overridden
from tickloom.sources.files import StorePath
from tickloom.sources.scratch import materialise, materialised, create_scratch_dir

# One batch of output: a NumPy array, an Arrow array or a list for each column.
Columns = Sequence
Transform = Callable[[DataFrame], DataFrame]

# A step's shuffle files are never read after its result is materialised, so they can be deleted
# without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_apps_with_package: set[str] = set()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    build_batch = _make_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    build_batch = _make_batch_builder(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(build_batch(func(group))), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each cogroup. The caller must ensure that group sizes are bounded."""
    build_batch = _make_batch_builder(left.sparkSession, schema)
    groups = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return groups.applyInArrow(
        lambda lhs, rhs: pa.table(build_batch(func(lhs, rhs))), schema
    )


def stored(df: DataFrame) -> DataFrame:
    """Eagerly materialise ``df`` on shared storage, where it stays until the application ends."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialise(df)


@contextmanager
def steps() -> Iterator[Transform]:
    """Yield a function like ``stored`` whose results are deleted when the context exits."""
    with ExitStack() as stack:

        def materialise_step(df: DataFrame) -> DataFrame:
            with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
                return stack.enter_context(materialised(df))

        yield materialise_step


def _make_batch_builder(
    spark: SparkSession, schema: str | StructType
) -> Callable[[Columns], pa.RecordBatch]:
    _distribute_package(spark)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            _to_arrow_array(column, field.type)
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


def _to_arrow_array(column, data_type: pa.DataType) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    context = spark.sparkContext
    package_dir = Path(tickloom.__file__).parent
    if context.applicationId in _apps_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = StorePath(spark, create_scratch_dir(spark, "code"))
    zip_path = scratch_dir / f"{scratch_dir.name}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    context.addPyFile(str(zip_path))
    _apps_with_package.add(context.applicationId)

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.builders import column, make_dataframe, hour, make_hourly_row, tick
from tests.stops import stopping_at
from tickloom.schemas import VERSIONED_HOURLY_SCHEMA
from tickloom.session import overridden
from tickloom.sources.files import StorePath
from tickloom.sources.scratch import materialised, create_scratch_dir
from tickloom.sources.tables import Table, series_table, tick_table


@pytest.fixture
def three_days(spark):
    return make_dataframe(
        spark, [tick(hour(24 * day), 1, poll_id=day) for day in range(3)]
    )


@pytest.fixture
def ticks(spark, tmp_path, three_days):
    table = tick_table(spark, tmp_path)
    table.append(three_days, "first load")
    return table


def test_append_is_idempotent_and_readable_by_load_id(spark, ticks, three_days):
    ticks.append(three_days, "first load")
    load_id = ticks.append(make_dataframe(spark, [tick(None, 1, poll_id=9)] * 2))
    assert column(spark.read.parquet(ticks.path), "poll_id") == [0, 1, 2, 9, 9]
    assert column(ticks.read_appended(load_id), "poll_id") == [9, 9]


@pytest.mark.parametrize(
    "move", [1, 3, 5], ids=["uncommitted", "half published", "unrecorded"]
)
def test_interrupted_append_completes_on_retry_without_duplicates(
    spark, tmp_path, three_days, move
):
    with stopping_at(StorePath, "move_to", move):
        tick_table(spark, tmp_path).append(three_days, "load")
    table = tick_table(spark, tmp_path)
    table.append(three_days, "load")
    assert column(table.read(), "poll_id") == [0, 1, 2]


def test_read_lists_only_requested_partitions(ticks):
    df = ticks.read(["2024-01-02", "1999-01-01"])
    assert column(df, "poll_id") == [1] and len(df.inputFiles()) == 1
    assert ticks.read([]).isEmpty()


def test_concurrent_appends_succeed(ticks, three_days):
    with ThreadPoolExecutor() as pool:
        list(pool.map(ticks.append, [three_days] * 3))
    assert ticks.read().count() == 12


def test_rewrite_clears_emptied_partitions_and_preserves_other_files(ticks, tmp_path):
    untouched_files = set(tmp_path.glob("tick_date=2024-01-03/*"))
    ticks.rewrite(lambda df: df.filter("poll_id = 1"), ["2024-01-01", "2024-01-02"])
    poll_ids_per_file = [
        pq.ParquetFile(path).read()["poll_id"] for path in tmp_path.rglob("*.parquet")
    ]
    assert sorted(
        poll_id for poll_ids in poll_ids_per_file for poll_id in poll_ids.to_pylist()
    ) == [1, 2]
    assert set(tmp_path.glob("tick_date=2024-01-03/*")) == untouched_files


def test_partition_lost_during_swap_is_restored(ticks, tmp_path, three_days):
    with stopping_at(Table, "_overwrite_partitions"):
        ticks.rewrite(lambda df: df.withColumn("poll_id", col("poll_id") + 10))
    shutil.rmtree(tmp_path / "tick_date=2024-01-02")
    assert column(ticks.read(), "poll_id") == [10, 11, 12]
    ticks.append(three_days)
    assert column(ticks.read(), "poll_id") == [0, 1, 2, 10, 11, 12]


def test_rewrite_with_change_id_is_idempotent(ticks):
    for _ in range(2):
        ticks.rewrite(lambda df: df.union(df), change_id="double")
    assert ticks.read().count() == 6


def test_rewrite_rejects_writes_to_unread_partitions(ticks):
    with pytest.raises(ValueError, match="unread partitions"):
        ticks.rewrite(lambda df: df.withColumn("ts", lit(hour(30))), ["2024-01-01"])
    assert column(ticks.read(), "poll_id") == [0, 1, 2]


def test_rewrite_aborts_on_conflicting_append(ticks, three_days):
    def append_during_rewrite(df):
        ticks.append(three_days)
        return df

    with pytest.raises(RuntimeError, match="another job"):
        ticks.rewrite(append_during_rewrite)
    assert ticks.read().count() == 6


def test_append_to_other_partition_does_not_abort_rewrite(spark, ticks):
    def append_during_rewrite(df):
        tick_table(spark, ticks.path).append(
            make_dataframe(spark, [tick(hour(48), 1, poll_id=9)])
        )
        return df.limit(0)

    ticks.rewrite(append_during_rewrite, ["2024-01-01"])
    assert column(ticks.read(), "poll_id") == [1, 2, 9]


@pytest.mark.parametrize(
    "move", [None, 7, 10, 13], ids=["whole", "set aside", "back", "new files"]
)
def test_row_wise_rewrite_preserves_concurrent_appends(ticks, three_days, move):
    def append_during_rewrite(df):
        ticks.append(three_days)
        return df.withColumn("poll_id", col("poll_id") + 10)

    with stopping_at(StorePath, "move_to", move) if move else nullcontext():
        ticks.rewrite(append_during_rewrite, beside_appends=True)
    assert column(ticks.read(), "poll_id") == [0, 1, 2, 10, 11, 12]


def test_rewrite_aborts_when_conflicting_rewrite_commits_first(ticks):
    def commit_conflicting_rewrite(df):
        ticks.rewrite(
            lambda partition_df: partition_df.withColumn("poll_id", lit(7)),
            ["2024-01-01"],
        )
        return df.limit(0)

    with pytest.raises(RuntimeError, match="another job"):
        ticks.rewrite(commit_conflicting_rewrite, ["2024-01-01"], beside_appends=True)
    assert column(ticks.read(), "poll_id") == [1, 2, 7]


def test_append_blocks_while_rewrite_publishes_same_partition(spark, ticks):
    concurrent_writer = tick_table(spark, ticks.path)
    late_df = make_dataframe(spark, [tick(hour(0), 1, poll_id=9)])
    append_futures = []

    def append_during_conflict_check(*_):
        append_futures.append(pool.submit(concurrent_writer.append, late_df))
        with pytest.raises(TimeoutError):
            append_futures[0].result(timeout=3)
        return False

    with ThreadPoolExecutor() as pool:
        with patch.object(ticks, "has_changed", append_during_conflict_check):
            ticks.rewrite(lambda df: df.limit(0), ["2024-01-01"])
        append_futures[0].result()
    assert column(ticks.read(), "poll_id") == [1, 2, 9]


def test_lock_held_by_killed_job_expires(ticks, tmp_path, three_days):
    expires_at = int(time.time()) + 3
    (tmp_path / "_locks" / "claim-of-a-killed-job" / str(expires_at)).mkdir(
        parents=True
    )
    ticks.append(three_days)
    assert time.time() >= expires_at and ticks.read().count() == 6


@pytest.mark.parametrize("move", [2, 3, 5])
def test_rewrite_interrupted_during_renames_recovers_from_staged_files(
    ticks, tmp_path, move
):
    with stopping_at(StorePath, "move_to", move):
        ticks.rewrite(lambda df: df.withColumn("poll_id", col("poll_id") + 10))
    written_files = {path.name for path in tmp_path.rglob("*.parquet")}
    assert column(ticks.read(), "poll_id") == [10, 11, 12]
    assert {
        path.name for path in tmp_path.glob("tick_date=*/*.parquet")
    } == written_files


def test_read_appended_lists_only_files_from_that_load(spark, ticks):
    load_id = ticks.append(make_dataframe(spark, [tick(hour(0), 1, poll_id=9)]))
    assert len(ticks.read_appended(load_id).inputFiles()) == 1
    ticks.rewrite(lambda df: df, ["2024-01-01"])
    assert column(ticks.read_appended("first load"), "poll_id") == [1, 2]


def test_reading_missing_table_fails_without_creating_it(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        series_table(spark, tmp_path / "mistyped").read()
    assert not (tmp_path / "mistyped").exists()


def test_directory_with_non_table_files_is_rejected(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(ValueError, match="notes.txt"):
        tick_table(spark, tmp_path)


def test_series_is_stored_in_one_file_per_week_sorted_by_time(spark, tmp_path):
    symbols = ["007", "7", "", "a/b", "A", "a"]
    rows = [
        make_hourly_row(hour_offset, 1.0, 1, symbol)
        for hour_offset in (2, 200, 0, 1)
        for symbol in symbols
    ]
    series_table(spark, tmp_path).replace(
        make_dataframe(spark, rows, VERSIONED_HOURLY_SCHEMA)
    )
    rows_per_file = [
        pq.ParquetFile(path).read().to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    for symbol in symbols:
        indices_per_file = [
            [row["hour_idx"] for row in file_rows if row["symbol"] == symbol]
            for file_rows in rows_per_file
        ]
        assert sorted(indices_per_file) == [[1, 2, 3], [201]]

    series_rows = series_table(spark, tmp_path).read_series("spot", "007").collect()
    assert [(row.symbol, row.hour_idx) for row in series_rows] == [
        ("007", n) for n in (1, 2, 3, 201)
    ]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path, write):
    hourly_df = spark.range(0, 200_000, numPartitions=8).select(
        lit("spot").alias("venue"),
        lit("A").alias("symbol"),
        xxhash64("id").alias("hour_idx"),
    )
    table = series_table(spark, tmp_path)
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        write(table, hourly_df)
    assert len(table.partitions()) == 1 < len(table.read().inputFiles())


def test_materialised_deletes_temp_files_on_exit(spark):
    with materialised(spark.range(3)) as df:
        files = df.inputFiles()
        assert df.count() == 3
    assert files and not any(StorePath(spark, path).exists() for path in files)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(mock_spark, "rows")

import json

import pytest

from tests.builders import (
    START_MILLIS,
    column,
    to_decimal,
    make_dataframe,
    make_poll,
    make_spot_body,
    make_hourly_row,
    watchlist,
)
from tickloom import schemas
from tickloom.cli import main
from tickloom.jobs.export import export_series
from tickloom.sources.landing import land

HOUR_MILLIS = 3_600_000


@pytest.fixture
def run(spark, tmp_path):
    """Write sample inputs and return a CLI runner that adds ``--name=tmp_path/name`` per extra argument."""
    polls = [
        make_poll(n, make_spot_body(10 * n, START_MILLIS + n * HOUR_MILLIS))
        for n in (1, 2, 5)
    ]
    for batch in (polls[:1], polls[1:]):
        land(make_dataframe(spark, batch, schemas.POLLS_SCHEMA), str(tmp_path / "spot"))
    watchlist(spark, "A").write.parquet(str(tmp_path / "watchlist"))

    def run_command(command, *path_options):
        main(
            [
                *command.split(),
                *(f"--{name}={tmp_path / name}" for name in path_options),
            ]
        )

    return run_command


def read_last_prices(spark, path):
    return column(spark.read.parquet(str(path)), "last_price")


def test_table_lifecycle_from_ingest_to_purge(spark, tmp_path, run):
    keys_df = make_dataframe(
        spark, [{"poll_id": 2, "symbol": "A"}], schemas.KEY_LISTS_SCHEMA
    )
    keys_df.write.parquet(str(tmp_path / "keys"))
    correction = {
        "correction_id": 1,
        "poll_id": 5,
        "symbol": "A",
        "last_price": to_decimal(90),
    }
    make_dataframe(spark, [correction], schemas.TICK_CORRECTIONS_SCHEMA).write.parquet(
        str(tmp_path / "corrections")
    )

    run("ingest", "spot", "watchlist", "ticks")
    run("refresh", "ticks", "hourly")
    assert read_last_prices(spark, tmp_path / "hourly") == [10, 20, 30, 40, 50]

    run("retract", "ticks", "keys")
    run("correct", "ticks", "corrections")
    run("compact --dates 2024-01-01", "ticks")
    run("expire --before 2024-01-01T03:00", "ticks", "archive")
    run("backfill --first-day 2024-01-01 --last-day 2024-01-01", "ticks", "hourly")
    run("keep-last", "hourly")
    run("export", "hourly", "output")
    assert read_last_prices(spark, tmp_path / "output") == [10, 30, 50, 70, 90]

    run("purge", "ticks", "hourly", "keys")
    run("refresh", "ticks", "hourly")
    assert (
        read_last_prices(spark, tmp_path / "ticks")
        == read_last_prices(spark, tmp_path / "hourly")
        == []
    )


def test_repeated_ingests_load_each_file_exactly_once(spark, tmp_path, run):
    for _ in range(2):
        run("ingest", "spot", "watchlist", "ticks")
        run("refresh --incremental", "ticks", "hourly")
        new_poll = make_poll(6, make_spot_body(60, START_MILLIS + 6 * HOUR_MILLIS))
        land(
            make_dataframe(spark, [new_poll], schemas.POLLS_SCHEMA),
            str(tmp_path / "spot"),
        )
    assert read_last_prices(spark, tmp_path / "ticks") == [10, 20, 50, 60]
    assert read_last_prices(spark, tmp_path / "hourly") == [10, 20, 30, 40, 50, 60]


def test_repairs_propagate_to_hourly_table_and_preserve_tick_lineage(
    spark, tmp_path, run
):
    duplicate_poll = make_poll(7, make_spot_body(10, START_MILLIS + HOUR_MILLIS), "B")
    land(
        make_dataframe(spark, [duplicate_poll], schemas.POLLS_SCHEMA),
        str(tmp_path / "spot"),
    )
    watchlist(spark, "A", "B").write.parquet(str(tmp_path / "entries"))
    make_dataframe(spark, [{"poll_id": 5}]).write.parquet(str(tmp_path / "retracted"))
    with pytest.raises(ValueError, match="plain table"):
        run("watch", "watchlist", "entries")

    run(f"watch --watchlist {tmp_path / 'versions'}", "entries")
    run(f"ingest --run-no 8 --watchlist {tmp_path / 'versions'}", "spot", "ticks")
    run("refresh", "ticks", "hourly")
    run("mislabelled --venue spot --symbol A", "ticks", "quarantine", "hourly")
    assert read_last_prices(spark, tmp_path / "quarantine") == [10]
    assert read_last_prices(spark, tmp_path / "hourly") == [10, 20, 30, 40, 50]

    run("amend", "ticks", "hourly", "retracted")
    run("compact", "ticks")
    assert read_last_prices(spark, tmp_path / "hourly") == [10, 20]
    lineage_df = spark.read.parquet(str(tmp_path / "ticks")).select(
        "run_no", "watchlist_version"
    )
    assert lineage_df.collect() == [(8, 1)] * 2


def test_missing_table_raises_and_preserves_previous_export(spark, tmp_path, run):
    hourly_df = make_dataframe(
        spark, [make_hourly_row(0, 7.0, 1)], schemas.VERSIONED_HOURLY_SCHEMA
    )
    export_series(hourly_df, str(tmp_path / "output"))
    for command in (["export", "hourly", "output"], ["refresh", "ticks", "hourly"]):
        with pytest.raises(FileNotFoundError, match="no table"):
            run(*command)
    assert read_last_prices(spark, tmp_path / "output") == [7]


def test_backlog_is_ingested_in_multiple_micro_batches(spark, tmp_path, run):
    run("stream --once --max-batch-bytes 1", "spot", "watchlist", "ticks", "checkpoint")
    assert read_last_prices(spark, tmp_path / "ticks") == [10, 20, 50]
    assert (tmp_path / "checkpoint" / "commits" / "1").exists()


def test_queries_run_by_name(spark, data_dir, capsys):
    main(["query", "--name", "series_catalog", "--data-dir", data_dir])
    assert "covering_hours" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="hourly_ohlc"):
        main(["query", "--name", "stored_ticks", "--data-dir", data_dir])

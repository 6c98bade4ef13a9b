"""Test batch jobs for correct writes, preservation of unaffected data and failure recovery."""

import json

import pytest

from tests.builders import (
    START_MILLIS,
    at,
    column,
    to_decimal,
    make_dataframe,
    hour,
    make_poll,
    make_spot_body,
    make_hourly_row,
    tick,
    watchlist,
)
from tests.stops import stopping_at
from tickloom import schemas
from tickloom.jobs import export, ingest, maintenance, refresh, retention
from tickloom.jobs.incremental import IncrementalRefresh
from tickloom.operators.resample import HOURLY_RESAMPLER
from tickloom.plans.accounting import build_load_report
from tickloom.sources.tables import (
    ConcurrentModificationError,
    Table,
    series_table,
    tick_table,
)


@pytest.fixture
def ticks(spark, tmp_path):
    return tick_table(spark, tmp_path / "ticks")


@pytest.fixture
def hourly(spark, tmp_path):
    return series_table(spark, tmp_path / "hourly")


def read_stored_prices(table, symbol="A"):
    rows = table.read_series("spot", symbol).orderBy("hour_ts").collect()
    return [(row.hour_ts.hour, row.hour_idx, row.last_price) for row in rows]


def test_ingest_skips_malformed_lines_and_is_idempotent(spark, tmp_path, ticks):
    record = {"poll_id": 1, "symbol": "A", "landed_at": "2024-01-01T00:00:00.000001"}
    record["body"] = json.dumps(make_spot_body(5))
    (tmp_path / "landing").mkdir()
    # The second line is deliberately truncated.
    (tmp_path / "landing" / "polls.json").write_text(
        json.dumps(record) + '\n{"poll_id": 2, "sym'
    )
    folders = {"spot": str(tmp_path / "landing")}
    for _ in range(2):
        ingested_df = ingest.ingest_folders(
            folders, watchlist(spark, "A"), ticks, "load"
        )
        assert column(ingested_df, "landed_at") == [at("00:00:00.000001")]
    assert ticks.read().count() == 1


def test_load_report_covers_every_tick_date(spark):
    existing_ticks = [tick("00:00", 1), tick("30:00", 2)]
    new_ticks = [tick("01:00", 4), tick(None, None)]
    report_df = build_load_report(
        make_dataframe(spark, existing_ticks + new_ticks),
        make_dataframe(spark, new_ticks),
    )
    counts = report_df.orderBy("tick_date").drop("venue", "tick_date").collect()
    assert counts == [(0, 1, 1, None), (1, 1, 2, 5), (1, 0, 1, 2)]


def test_quarantine_splits_input_into_valid_and_rejected_ticks(spark, tmp_path, ticks):
    rows = [
        tick("00:00", 1),
        tick("00:00", 1, bid_price=2),
        tick("01:00", 1, landed_at="00:00"),
    ]
    for _ in range(2):
        rejected_df = ingest.quarantine_ticks(
            make_dataframe(spark, rows), ticks, tmp_path / "quarantine"
        )
    assert column(rejected_df, "reason") == ["crossed", "future_time"]
    assert ticks.read().count() == 1


@pytest.mark.parametrize(
    ("store", "lingering"),
    [(refresh.upsert_hours, [(3, 3, 30)]), (refresh.replace_series, [])],
)
def test_replace_deletes_stale_hours_and_upsert_keeps_them(
    spark, hourly, store, lingering
):
    other_series_rows = [
        make_hourly_row(0, 1.0, 1, "B"),
        make_hourly_row(0, float("nan"), 2, "B"),
    ]
    hourly.append(
        make_dataframe(spark, other_series_rows, schemas.VERSIONED_HOURLY_SCHEMA)
    )
    rows = [tick("01:10", 10), tick("03:20", 30)]
    store(HOURLY_RESAMPLER.summarise(make_dataframe(spark, rows)), hourly)

    with_late_tick_df = HOURLY_RESAMPLER.summarise(
        make_dataframe(spark, [*rows, tick("00:50", 5)])
    )
    prices_before = [(1, 1, 10), (2, 2, 20), (3, 3, 30)]
    prices_after = [(0, 1, 5), (1, 2, 10), (2, 3, 10), *lingering]
    for step, expected in (
        ("_commit", prices_before),
        ("_overwrite_partitions", prices_after),
    ):
        with stopping_at(Table, step):
            store(with_late_tick_df, hourly)
        assert read_stored_prices(hourly) == expected
    store(with_late_tick_df, hourly)
    assert read_stored_prices(hourly) == prices_after
    assert read_stored_prices(hourly, "B") == [(0, 1, None)]


def test_incremental_refresh_rewrites_only_changed_partitions(spark, tmp_path, hourly):
    initial_ticks = [
        tick(ts, price, symbol)
        for symbol in "ABCDEFGH"
        for ts, price in [("01:10", 10), ("03:20", 30)]
    ]
    initial_ticks.append(tick("400:00", 1, "in another week"))
    job = IncrementalRefresh(hourly)
    job.add(HOURLY_RESAMPLER.summarise(make_dataframe(spark, initial_ticks)), "early")
    files_before = set(hourly.read().inputFiles())

    late_summaries_df = HOURLY_RESAMPLER.summarise(
        make_dataframe(spark, [tick("00:50", 5, landed_at="09:00")])
    )
    with stopping_at(Table, "rewrite"):
        job.add_and_list_changes(late_summaries_df, "late")
    changes_df = job.add_and_list_changes(late_summaries_df, "late")
    assert column(changes_df, "change_kind", "hour_ts") == [
        "insert",
        "update",
        "update",
        "delete",
    ]
    assert read_stored_prices(hourly) == [(0, 1, 5), (1, 2, 10), (2, 3, 10)]
    assert hourly.read().count() == 25
    assert len(files_before - set(hourly.read().inputFiles())) == 1 < len(files_before)
    assert sorted(
        job.add_and_list_changes(late_summaries_df, "late").collect()
    ) == sorted(changes_df.collect())


def test_ingest_and_refresh_retry_does_not_duplicate_ticks(spark, ticks, hourly):
    ticks.append(make_dataframe(spark, [tick("00:00", 10)]))
    polls = {
        "spot": make_dataframe(
            spark,
            [make_poll(2, make_spot_body(40, START_MILLIS))],
            schemas.POLLS_SCHEMA,
        )
    }
    with stopping_at(refresh, "replace_series"):
        refresh.run_ingest_and_refresh(
            polls, watchlist(spark, "A"), ticks, hourly, "cycle 1"
        )
    refresh.run_ingest_and_refresh(
        polls, watchlist(spark, "A"), ticks, hourly, "cycle 1"
    )
    assert read_stored_prices(hourly) == [(0, 1, 25)]


def test_delete_by_keys_can_empty_dated_and_null_date_partitions(spark, ticks):
    rows = [
        tick(hour(0), 1, poll_id=1),
        tick(None, 1, poll_id=1),
        tick(hour(30), 1, poll_id=2),
    ]
    ticks.append(make_dataframe(spark, rows))
    keys_df = make_dataframe(spark, [{"poll_id": 1}, {"poll_id": 1}, {}]).select(
        "poll_id"
    )
    with stopping_at(Table, "_overwrite_partitions"):
        maintenance.delete_by_keys(ticks, keys_df)
    maintenance.delete_by_keys(ticks, keys_df)
    assert column(spark.read.parquet(ticks.path), "poll_id") == [2]


def test_older_correction_does_not_overwrite_newer_correction(spark, ticks):
    ticks.append(make_dataframe(spark, [tick("00:00", 1), tick("00:00", 1, "B")]))
    for correction_id in (7, 5):
        correction = {
            "correction_id": correction_id,
            "poll_id": 1,
            "symbol": "A",
            "ask_price": to_decimal(correction_id),
        }
        maintenance.correct_ticks(
            ticks, make_dataframe(spark, [correction], schemas.TICK_CORRECTIONS_SCHEMA)
        )
    corrected_df = (
        ticks.read().orderBy("symbol").select("ask_price", "bid_price", "correction_id")
    )
    assert corrected_df.collect() == [(7, 1, 7), (1, 1, None)]


def test_purge_resumes_after_failure_between_tables(spark, ticks, hourly):
    ticks.append(
        make_dataframe(spark, [tick("00:00", 1, symbol) for symbol in ("", "A", None)])
    )
    hourly_rows = [make_hourly_row(0, 1.0, 1, symbol) for symbol in ("", "A")]
    hourly.append(make_dataframe(spark, hourly_rows, schemas.VERSIONED_HOURLY_SCHEMA))
    tables = {"ticks": ticks, "hourly": hourly}
    with stopping_at(maintenance, "delete_by_keys", call=2):
        maintenance.purge_symbols(tables, watchlist(spark, ""), "purge")
    for _ in range(2):
        report = maintenance.purge_symbols(
            tables, watchlist(spark, ""), "purge"
        ).collect()
        assert sorted(report) == [
            ("hourly", "spot", 1, 1, 1),
            ("ticks", "spot", 1, 2, 1),
        ]
    assert column(ticks.read(), "symbol") == [None, "A"]
    assert column(hourly.read(), "symbol") == ["A"]


def test_compaction_merges_files_and_removes_only_duplicates(spark, ticks):
    for poll_id in (1, 1, 2):
        ticks.append(make_dataframe(spark, [tick("00:00", None, poll_id=poll_id)]))
    (report,) = maintenance.compact_ticks(ticks).collect()
    assert (report.rows_before, report.rows_after) == (3, 2)
    assert len(ticks.read().inputFiles()) == 1


@pytest.mark.parametrize("step", ["rewrite", "_overwrite_partitions"])
def test_expiry_counts_ticks_exactly_once_with_retries_and_late_data(
    spark, tmp_path, ticks, step
):
    archive_path = str(tmp_path / "archive")
    ticks.append(
        make_dataframe(
            spark, [tick("00:00", 10), tick("00:00", 1, None), tick("30:00", 5)]
        )
    )
    with stopping_at(Table, step):
        retention.expire_ticks(ticks, archive_path, hour(24))
    for late_price in (20, 30):
        ticks.append(make_dataframe(spark, [tick("00:30", late_price)]))
        summaries_df = retention.expire_ticks(ticks, archive_path, hour(24))
    assert summaries_df.select("tick_count", "last_sum").collect() == [(3, 60)]
    assert column(ticks.read(), "last_price") == [1, 5]
    assert column(retention.summarise_full_history(ticks), "tick_count", "hour_ts") == [
        3,
        1,
    ]
    with pytest.raises(ValueError, match="already has its archive"):
        retention.expire_ticks(ticks, str(tmp_path / "another"), hour(24))


def test_expiry_preserves_concurrently_appended_tick(
    spark, tmp_path, ticks, monkeypatch
):
    ticks.append(make_dataframe(spark, [tick("00:00", 10)]))

    def inject_concurrent_append(df):
        ticks.append(make_dataframe(spark, [tick("00:30", 20)]))
        return Table.partitions_of(ticks, df)

    monkeypatch.setattr(ticks, "partitions_of", inject_concurrent_append)
    with pytest.raises(ConcurrentModificationError):
        retention.expire_ticks(ticks, str(tmp_path / "archive"), hour(24))
    assert column(retention.summarise_full_history(ticks), "last_sum") == [30]


def test_export_overwrites_previous_export(spark, tmp_path):
    symbols = ["007", "7", "", "A", "a", "A ", "x/y=%'", "é", "é"]
    for export_symbols in (["gone", "7"], symbols):
        rows = [
            make_hourly_row(offset, 1.0, 1, symbol)
            for symbol in export_symbols
            for offset in (1, 0)
        ]
        export.export_series(
            make_dataframe(spark, rows, schemas.VERSIONED_HOURLY_SCHEMA), str(tmp_path)
        )
    assert column(export.describe_export(spark, str(tmp_path)), "symbol") == sorted(
        symbols
    )
    assert len(list(tmp_path.glob("venue_folder=*/symbol_folder=*"))) == len(symbols)
    empty_symbol_rows = export.read_exported(spark, str(tmp_path), "spot", "").collect()
    assert [(row.symbol, row.hour_idx) for row in empty_symbol_rows] == [
        ("", 1),
        ("", 2),
    ]


def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / ".notes").write_text("not an export")
    with pytest.raises(ValueError, match="not an export"):
        export.export_series(
            make_dataframe(spark, [], schemas.VERSIONED_HOURLY_SCHEMA), str(tmp_path)
        )
    assert (tmp_path / ".notes").exists()

"""Test streaming jobs one micro-batch at a time.

Each batch is also replayed to simulate crash recovery. Each file's modification time is set a
month earlier than the previous file's, to simulate a backlog moved into the landing directory.
"""

import os
import time
from datetime import timedelta
from functools import partial

import pytest

from tests.builders import (
    START_MILLIS,
    at,
    column,
    make_dataframe,
    make_perp_body,
    make_poll,
    make_spot_body,
    make_hourly_row,
    tick,
    watchlist,
)
from tests.stops import stopping_at
from tickloom import schemas
from tickloom.sources.landing import land, stream_landing_files
from tickloom.sources.tables import Table, series_table, tick_table
from tickloom.sources.watchlists import StoredWatchlist
from tickloom.streaming import hourly, ingest, monitoring
from tickloom.streaming.runner import Schedule


class StreamHarness:
    """Writes test rows to a landing directory and exposes them as a streaming DataFrame."""

    def __init__(self, spark, landing_dir, schema=schemas.TICKS_SCHEMA):
        landing_dir.mkdir()
        self._spark = spark
        self._folder = landing_dir
        self._schema = schema
        self._modified = time.time()
        self.stream = stream_landing_files(spark, str(landing_dir), schema)

    def deliver(self, *rows):
        existing_files = set(self._folder.glob("*.json"))
        land(
            make_dataframe(self._spark, rows, self._schema).coalesce(1),
            str(self._folder),
        )
        for path in set(self._folder.glob("*.json")) - existing_files:
            os.utime(path, (self._modified, self._modified))
        self._modified -= timedelta(days=30).total_seconds()


@pytest.fixture
def run(tmp_path):
    """Return a helper that runs a job to completion, deletes its last batch commit and reruns it."""
    checkpoint_dir = tmp_path / "checkpoint"

    def run_with_replay(job):
        job(Schedule(str(checkpoint_dir), every=None)).awaitTermination()
        commits_dir = checkpoint_dir / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        job(Schedule(str(checkpoint_dir), every=None)).awaitTermination()

    return run_with_replay


@pytest.fixture
def ticks(spark, tmp_path):
    return StreamHarness(spark, tmp_path / "landing")


@pytest.fixture
def polls(spark, tmp_path):
    return {
        venue: StreamHarness(spark, tmp_path / venue, schemas.POLLS_SCHEMA)
        for venue in schemas.VENUES
    }


def streams(feeds):
    return {name: feed.stream for name, feed in feeds.items()}


def test_concurrent_ingest_streams_write_to_same_table(spark, tmp_path, polls):
    table = tick_table(spark, tmp_path / "ticks")
    queries = [
        ingest.start_ingest(
            {venue: feed.stream},
            watchlist(spark, "A"),
            table,
            Schedule(
                str(tmp_path / f"{venue}-checkpoint"), timedelta(milliseconds=200)
            ),
        )
        for venue, feed in polls.items()
    ]
    try:
        polls["spot"].deliver(make_poll(1, make_spot_body(1)), make_poll(2, None))
        polls["perp"].deliver(
            make_poll(3, make_perp_body(1)), make_poll(4, make_perp_body(1), "unlisted")
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert column(table.read(), "poll_id") == [1, 3]


def test_watchlist_update_applies_from_next_batch(spark, tmp_path, polls):
    table = tick_table(spark, tmp_path / "ticks")
    symbols = ["A"]
    schedule = Schedule(str(tmp_path / "checkpoint"), timedelta(milliseconds=200))
    query = ingest.start_ingest(
        streams(polls), lambda: watchlist(spark, *symbols), table, schedule
    )
    try:
        for poll_id in (1, 3):
            polls["spot"].deliver(
                make_poll(poll_id, make_spot_body(1)),
                make_poll(poll_id + 1, make_spot_body(1), "B"),
            )
            query.processAllAvailable()
            symbols[:] = ["B"]
    finally:
        query.stop()
    assert column(table.read(), "poll_id") == [1, 4]


def test_late_ticks_repair_and_can_shorten_series(spark, tmp_path, ticks, run):
    table = series_table(spark, tmp_path / "hourly")
    steps = [
        (
            [tick("01:00", 10), tick("05:00", 50), tick("00:00", 1, "B")],
            [10, 20, 30, 40, 50, 1],
        ),
        ([tick("03:00", 70)], [10, 40, 70, 60, 50, 1]),
        ([tick("00:30", 5), tick("03:30", 30)], [5, 10, 30, 50, 50, 1]),
    ]
    for batch, expected in steps:
        ticks.deliver(*batch)
        run(partial(hourly.start_repair, ticks.stream, table))
        assert column(table.read(), "last_price", "symbol", "hour_ts") == expected


def test_full_cycle_includes_existing_ticks_and_recovers_from_crash(
    spark, tmp_path, polls, run
):
    ticks_table = tick_table(spark, tmp_path / "ticks")
    ticks_table.append(make_dataframe(spark, [tick("00:00", 10), tick("02:00", 10)]))
    hourly_table = series_table(spark, tmp_path / "hourly")
    job = partial(
        hourly.start_full_cycle,
        streams(polls),
        watchlist(spark, "A"),
        ticks_table,
        hourly_table,
    )
    polls["spot"].deliver(make_poll(2, make_spot_body(50, START_MILLIS + 7_200_000)))
    polls["perp"].deliver(make_poll(3, make_perp_body(7)))
    with stopping_at(Table, "rewrite"):
        run(job)
    run(job)
    assert column(ticks_table.read(), "poll_id") == [1, 1, 2, 3]
    assert column(hourly_table.read(), "last_price", "venue", "hour_ts") == [
        7,
        10,
        20,
        30,
    ]


@pytest.mark.parametrize(("limit", "final"), [(None, 15), (timedelta(days=1), 10)])
def test_running_means_include_late_ticks_within_max_lateness(
    spark, tmp_path, ticks, run, limit, final
):
    means_table = hourly.get_hourly_means_table(spark, tmp_path / "means")
    steps = [
        ([tick("00:00", 10), tick("900:00", 1)], [10, 1]),
        ([tick("00:59", 20)], [final, 1]),
    ]
    for batch, expected in steps:
        ticks.deliver(*batch)
        run(
            partial(
                hourly.start_running_means,
                ticks.stream,
                means_table,
                max_lateness=limit,
            )
        )
        assert column(means_table.read(), "last_price", "hour_ts") == expected
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_closed_hours_are_published_once_and_late_ticks_quarantined(
    spark, tmp_path, ticks, run
):
    means_table = hourly.get_hourly_means_table(spark, tmp_path / "means")
    late_ticks_table = hourly.late_tick_table(spark, tmp_path / "late")
    job = partial(
        hourly.start_closed_hours, ticks.stream, means_table, late_ticks_table
    )

    ticks.deliver(tick("00:10", 10), tick("500:00", 1, landed_at="02:00"))
    run(job)
    assert means_table.read().isEmpty()

    ticks.deliver(
        tick("00:20", 20, landed_at="02:59:59"), tick("00:30", 98, landed_at="03:00")
    )
    with stopping_at(Table, "replace"):
        run(job)
    run(job)
    assert column(means_table.read(), "last_price") == [15]

    out_of_order_tick = tick("00:40", 99)
    ticks.deliver(out_of_order_tick)
    run(job)
    assert column(means_table.read(), "last_price") == [15]
    assert column(late_ticks_table.read(), "last_price") == [98, 99]


def test_stale_version_does_not_overwrite_newer_version(spark, tmp_path, run):
    feed = StreamHarness(spark, tmp_path / "landing", schemas.VERSIONED_HOURLY_SCHEMA)
    table = series_table(
        spark, tmp_path / "hourly", hourly.HOURLY_VERSION_COUNTS_SCHEMA
    )
    for row in (
        make_hourly_row(0, None, version=9),
        make_hourly_row(0, 1.0, version=3),
    ):
        feed.deliver(row)
        run(partial(hourly.start_newest_versions, feed.stream, table))
    stored_df = table.read().select("last_price", "row_version", "versions_seen")
    assert stored_df.collect() == [(None, 9, 2)]


def test_polls_are_deduplicated_regardless_of_lateness(spark, tmp_path, polls, run):
    table = ingest.poll_table(spark, tmp_path / "polls")
    job = partial(ingest.start_deduplication, streams(polls), table)
    polls["spot"].deliver(
        make_poll(1, "{}"), make_poll(1, "{}"), make_poll(2, "{}", landed_at="9000:00")
    )
    run(job)
    polls["spot"].deliver(make_poll(1, "{}"), make_poll(3, None))
    polls["perp"].deliver(make_poll(1, "{}"))
    run(job)
    assert column(table.read(), "poll_id", "venue", "poll_id") == [1, 1, 2, 3]


def test_replies_join_across_batches_within_two_minutes(spark, tmp_path, run):
    quote_feed = StreamHarness(spark, tmp_path / "quotes", schemas.QUOTE_REPLIES_SCHEMA)
    trade_feed = StreamHarness(spark, tmp_path / "trades", schemas.TRADE_REPLIES_SCHEMA)
    table = ingest.get_paired_tick_table(spark, tmp_path / "ticks")
    job = partial(ingest.start_pairing, quote_feed.stream, trade_feed.stream, table)

    def make_reply(reply_id, landed_at):
        payload = {
            "best_quote": {"ask_price": "2"},
            "trades": [{"time_ms": START_MILLIS}],
        }
        return {
            "reply_id": reply_id,
            "poll_id": 1,
            "symbol": "A",
            "landed_at": at(landed_at),
        } | payload

    quote_feed.deliver(make_reply(1, "00:10"))
    trade_feed.deliver(make_reply(1, "00:07:59.999999"), make_reply(2, "00:08"))
    run(job)
    trade_feed.deliver(make_reply(3, "00:12"), make_reply(4, "00:12:00.000001"))
    run(job)
    assert column(table.read(), "trade_reply_id") == [2, 3]

    for feed in (quote_feed, trade_feed):
        feed.deliver(make_reply(5, "50:00"))
    run(job)
    delayed_reply = make_reply(6, "00:09")
    trade_feed.deliver(delayed_reply)
    run(job)
    assert column(table.read(), "trade_reply_id") == [2, 3, 5, 6]
    assert (
        ingest.get_reply_table(spark, Schedule(str(tmp_path / "checkpoint")))
        .read()
        .count()
        == 8
    )


def test_late_tick_only_updates_price_board_tick_count(spark, tmp_path, ticks, run):
    board_table = monitoring.board_table(spark, tmp_path / "board")
    for row in (tick("05:00", None), tick("01:00", 1, poll_id=9)):
        ticks.deliver(row)
        run(partial(monitoring.start_price_board, ticks.stream, board_table))
    board_df = board_table.read().select("ts", "last_price", "tick_count")
    assert board_df.collect() == [(at("05:00"), None, 2)]


def test_silence_alert_opens_during_gap_and_closes_when_ticks_resume(
    spark, tmp_path, ticks, run
):
    alerts_table = monitoring.alert_table(spark, tmp_path / "alerts")
    steps = [
        ([tick("00:00", 1), tick("02:00", 1, "unlisted")], []),
        ([tick("02:00:01", 1, None)], [("spot", "A", at("00:00"), None)]),
        (
            [tick("03:00", 1), tick("05:00", 1)],
            [("spot", "A", at("00:00"), at("03:00"))],
        ),
    ]
    for batch, expected in steps:
        ticks.deliver(*batch)
        run(
            partial(
                monitoring.start_silence_alerts,
                ticks.stream,
                watchlist(spark, "A"),
                alerts_table,
            )
        )
        assert alerts_table.read().collect() == expected


def test_streams_handle_empty_batch(spark, tmp_path, ticks, polls):
    watchlist_df = watchlist(spark, "A")
    means_table = hourly.get_hourly_means_table(spark, tmp_path / "means")
    jobs = [
        (hourly.start_repair, ticks.stream, series_table),
        (hourly.start_closed_hours, ticks.stream, means_table, hourly.late_tick_table),
        (monitoring.start_price_board, ticks.stream, monitoring.board_table),
        (
            monitoring.start_silence_alerts,
            ticks.stream,
            watchlist_df,
            monitoring.alert_table,
        ),
        (ingest.start_ingest, streams(polls), watchlist_df, tick_table),
        (ingest.start_deduplication, streams(polls), ingest.poll_table),
    ]
    ticks.deliver()
    polls["spot"].deliver()
    for start_job, *args, open_table in jobs:
        job_dir = tmp_path / start_job.__name__
        table = open_table(spark, job_dir / "table")
        start_job(
            *args, table, Schedule(str(job_dir / "state"), every=None)
        ).awaitTermination()
        assert (job_dir / "state" / "commits" / "0").exists() and table.read().isEmpty()


def test_batch_replay_is_idempotent_after_watchlist_update(spark, tmp_path, run):
    spot_feed = StreamHarness(spark, tmp_path / "spot", schemas.POLLS_SCHEMA)
    ticks_table = tick_table(spark, tmp_path / "t")
    versioned_watchlist = StoredWatchlist(spark, str(tmp_path / "watchlist"))
    job = partial(
        ingest.start_ingest,
        {"spot": spot_feed.stream},
        versioned_watchlist,
        ticks_table,
    )

    versioned_watchlist.publish(watchlist(spark, "A"))
    spot_feed.deliver(
        make_poll(1, make_spot_body(1), "A"), make_poll(2, make_spot_body(2), "B")
    )
    with stopping_at(Table, "_publish"):
        run(job)
    for poll_id, symbols in [(3, ["B"]), (5, [])]:
        versioned_watchlist.publish(watchlist(spark, *symbols))
        spot_feed.deliver(
            make_poll(poll_id, make_spot_body(1), "A"),
            make_poll(poll_id + 1, make_spot_body(2), "B"),
        )
        run(job)
    stored_rows = ticks_table.read().select("poll_id", "watchlist_version").collect()
    assert sorted(map(tuple, stored_rows)) == [(1, 1), (4, 2)]


def test_scheduled_runs_ingest_each_file_exactly_once_after_crash(spark, tmp_path):
    spot_feed, perp_feed = (
        StreamHarness(spark, tmp_path / venue, schemas.POLLS_SCHEMA)
        for venue in schemas.VENUES
    )
    landing_dirs = {venue: str(tmp_path / venue) for venue in schemas.VENUES}
    ticks_table = tick_table(spark, tmp_path / "ticks")
    job = partial(
        ingest.ingest_new_files, landing_dirs, watchlist(spark, "A"), ticks_table
    )

    job(run_no=1)
    assert ticks_table.read().count() == 0
    spot_feed.deliver(
        make_poll(1, make_spot_body(1)),
        make_poll(1, make_spot_body(1)),
        make_poll(2, None),
    )
    perp_feed.deliver(make_poll(3, make_perp_body(3)))
    with stopping_at(Table, "_publish"):
        job(run_no=2)
    job(run_no=2)
    spot_feed.deliver(make_poll(4, make_spot_body(4)))
    job(run_no=3)
    job(run_no=4)
    stored_rows = ticks_table.read().select("poll_id", "run_no").collect()
    assert sorted(map(tuple, stored_rows)) == [(1, 2), (1, 2), (3, 2), (4, 3)]

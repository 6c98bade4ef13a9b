"""Command-line interface with one subcommand per job, for a scheduler or ``spark-submit``."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date, datetime
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import queries, schemas
from tickloom.jobs import database, export, maintenance, mislabelled, refresh, retention
from tickloom.jobs.incremental import IncrementalRefresh
from tickloom.session import get_session
from tickloom.sources.database import Database
from tickloom.sources.landing import stream_landing_files
from tickloom.sources.tables import Table, series_table, tick_table
from tickloom.sources.watchlists import StoredWatchlist, Watchlist, get_current_entries
from tickloom.streaming.hourly import start_full_cycle
from tickloom.streaming.ingest import ingest_new_files, start_ingest
from tickloom.streaming.runner import Schedule

_POLL_KEYS_SCHEMA = schemas.build_schema(poll_id=schemas.LONG)
_SYMBOL_KEYS_SCHEMA = schemas.build_schema(symbol=schemas.STRING)

# A command's options are its parameters after ``spark``; those without a default are required.
_OPTIONS = {
    "archive": {"help": "folder with the summaries of expired ticks"},
    "before": {
        "help": "UTC time before which ticks expire",
        "type": datetime.fromisoformat,
    },
    "change_id": {"help": "name of this change; give the same one to a rerun"},
    "checkpoint": {"help": "folder for the stream's progress and state"},
    "connection": {"help": "local JSON file with the JDBC url and properties"},
    "corrections": {"help": "Parquet table of tick corrections"},
    "data_dir": {"help": "folder with the input tables"},
    "dates": {"help": "only these dates", "nargs": "+"},
    "delisted": {"help": "Parquet table of the symbol values to purge"},
    "entries": {"help": "Parquet table of all venues and symbols of the new version"},
    "file_format": {
        "help": "format of the landed files",
        "choices": ("json", "parquet"),
    },
    "first_day": {"help": "first UTC date to rebuild", "type": date.fromisoformat},
    "hourly": {"help": "the hourly table"},
    "incremental": {"help": "read only the ticks that changed", "action": "store_true"},
    "keys": {"help": "Parquet table of keys"},
    "landed_archive": {
        "help": "folder to which landed files are moved once they are stored"
    },
    "last_day": {"help": "last UTC date to rebuild", "type": date.fromisoformat},
    "load_id": {
        "help": "name of this load; a rerun under the same name adds nothing twice"
    },
    "max_batch_bytes": {"help": "take a backlog in batches of this size", "type": int},
    "name": {"help": "name of the query"},
    "once": {
        "help": "stop when caught up instead of running on",
        "action": "store_true",
    },
    "output": {"help": "folder for the result"},
    "perp": {"help": "folder of landed perp polls"},
    "quarantine": {"help": "the table of mislabelled ticks"},
    "replace": {
        "help": "replace whole series instead of single hours",
        "action": "store_true",
    },
    "retracted": {"help": "Parquet table of the poll_id values to delete"},
    "run_no": {"help": "number of this run, to store with its ticks", "type": int},
    "spot": {"help": "folder of landed spot polls"},
    "sql": {"help": "SELECT of symbol, ts, ask_price, bid_price and last_price"},
    "symbol": {"help": "symbol of the instrument that was really fetched"},
    "table": {"help": "name of the database table"},
    "ticks": {"help": "the tick table"},
    "venue": {"help": "venue of the selected ticks"},
    "version": {
        "help": "number of this delivery; it must rise from one to the next",
        "type": int,
    },
    "watchlist": {
        "help": "the venues and symbols to ingest: Parquet, or as stored by watch"
    },
}


def _ingest(
    spark,
    watchlist,
    ticks,
    spot=None,
    perp=None,
    file_format="json",
    run_no=None,
    max_batch_bytes=None,
):
    """Append ticks from landing files that have not been ingested yet."""
    watchlist_source = _load_watchlist(spark, watchlist)
    table = tick_table(spark, ticks)
    ingest_new_files(
        _folders(spot, perp),
        watchlist_source,
        table,
        file_format,
        run_no,
        max_batch_bytes,
    )


def _watch(spark, watchlist, entries):
    """Publish a new watchlist version; running streams pick it up in their next micro-batch."""
    StoredWatchlist(spark, watchlist).publish(
        _read(spark, entries, schemas.WATCHLIST_SCHEMA)
    )


def _refresh(spark, ticks, hourly, replace=False, incremental=False):
    """Recompute both venues' hourly series and store them."""
    source = tick_table(spark, ticks)
    target = series_table(spark, hourly)
    if incremental:
        IncrementalRefresh(target).follow(source)
    else:
        write_fn = refresh.replace_series if replace else refresh.upsert_hours
        write_fn(retention.summarise_full_history(source), target)


def _backfill(spark, ticks, hourly, first_day, last_day):
    """Rebuild a range of dates in the hourly table."""
    history = retention.summarise_full_history(tick_table(spark, ticks))
    refresh.backfill(history, series_table(spark, hourly), first_day, last_day)


def _stream(
    spark,
    watchlist,
    ticks,
    checkpoint,
    spot=None,
    perp=None,
    hourly=None,
    file_format="json",
    max_batch_bytes=None,
    landed_archive=None,
    once=False,
):
    """Ingest polls every two minutes and optionally keep an hourly table up to date."""
    polls = {
        venue: stream_landing_files(
            spark,
            folder,
            schemas.POLLS_SCHEMA,
            file_format,
            max_batch_bytes,
            landed_archive,
        )
        for venue, folder in _folders(spot, perp).items()
    }
    watchlist_source = _load_watchlist(spark, watchlist)
    table = tick_table(spark, ticks)
    schedule = Schedule(checkpoint, every=None) if once else Schedule(checkpoint)
    if hourly is None:
        query = start_ingest(polls, watchlist_source, table, schedule)
    else:
        query = start_full_cycle(
            polls, watchlist_source, table, series_table(spark, hourly), schedule
        )
    query.awaitTermination()


def _keep_last(spark, hourly):
    """Deduplicate the hourly table, keeping the latest row per series and hour."""
    maintenance.drop_superseded(series_table(spark, hourly))


def _compact(spark, ticks, dates=None):
    """Compact the tick table's files and remove duplicate rows."""
    maintenance.compact_ticks(tick_table(spark, ticks).existing(), dates)


def _expire(spark, ticks, archive, before):
    """Archive old ticks as hourly summaries and delete them from the tick table."""
    retention.expire_ticks(tick_table(spark, ticks), archive, before)


def _retract(spark, ticks, keys, hourly=None):
    """Delete ticks by poll_id, then refresh the hourly table if one is given."""
    with _open_ticks_with_hourly_sync(spark, ticks, hourly) as table:
        maintenance.delete_by_keys(table, _read(spark, keys, _POLL_KEYS_SCHEMA))


def _correct(spark, ticks, corrections, hourly=None):
    """Apply price corrections to ticks, then refresh the hourly table if one is given."""
    with _open_ticks_with_hourly_sync(spark, ticks, hourly) as table:
        maintenance.correct_ticks(
            table, _read(spark, corrections, schemas.TICK_CORRECTIONS_SCHEMA)
        )


def _amend(
    spark,
    ticks,
    hourly,
    retracted=None,
    corrections=None,
    delisted=None,
    change_id=None,
):
    """Retract, correct and purge ticks in one rewrite, then refresh the hourly table."""
    maintenance.amend_history(
        tick_table(spark, ticks),
        series_table(spark, hourly),
        retracted and _read(spark, retracted, _POLL_KEYS_SCHEMA),
        corrections and _read(spark, corrections, schemas.TICK_CORRECTIONS_SCHEMA),
        delisted and _read(spark, delisted, _SYMBOL_KEYS_SCHEMA),
        change_id,
    )


def _mislabelled(spark, ticks, quarantine, venue, symbol, hourly=None):
    """Quarantine ticks that contain the given symbol's prices but are labelled as other symbols."""
    quarantine_table = mislabelled.open_quarantine_table(spark, quarantine)
    with _open_ticks_with_hourly_sync(spark, ticks, hourly) as table:
        mislabelled.quarantine_mislabelled(table, quarantine_table, venue, symbol)


def _purge(spark, ticks, hourly, keys, change_id=None):
    """Delete the given symbols from the tick and hourly tables, the archive and the summaries."""
    tables = {
        "ticks": tick_table(spark, ticks).existing(),
        "hourly_prices": series_table(spark, hourly).existing(),
    }
    maintenance.purge_symbols(
        tables, _read(spark, keys, _SYMBOL_KEYS_SCHEMA), change_id
    ).show()


def _export(spark, hourly, output):
    """Export the hourly table as one folder per series."""
    export.export_series(series_table(spark, hourly).read(), output)


def _import(spark, connection, venue, sql, ticks, load_id=None):
    """Append the result of a database query to the tick table."""
    source = _database_from_settings(spark, connection)
    database.import_ticks(source, {venue: sql}, tick_table(spark, ticks), load_id)


def _fetch(spark, connection, sql, keys, output):
    """Fetch database ticks matching a key table on all its columns; write them to a new folder."""
    key_dfs = {keys: spark.read.parquet(keys)}
    database.fetch_ticks(
        _database_from_settings(spark, connection), sql, key_dfs
    ).write.parquet(output)


def _publish(spark, hourly, watchlist, connection, table, version):
    """Upsert the watchlisted hourly series into a database table."""
    delivery = database.as_delivery(series_table(spark, hourly).read(), version)
    _, watchlist_entries = get_current_entries(_load_watchlist(spark, watchlist))
    database.publish_hourly(
        delivery, watchlist_entries, _database_from_settings(spark, connection), table
    )


def _query(spark, name, data_dir, output=None):
    """Run a built-in query, and show its first rows or write the result to a new folder."""
    available_queries = discover_queries()
    if name not in available_queries:
        raise SystemExit(
            f"unknown query {name}; choose from: {', '.join(sorted(available_queries))}"
        )
    result = available_queries[name](spark, data_dir)
    if output is None:
        result.show(truncate=False)
    else:
        result.write.parquet(output)


_COMMANDS = {
    "ingest": _ingest,
    "watch": _watch,
    "refresh": _refresh,
    "backfill": _backfill,
    "stream": _stream,
    "keep-last": _keep_last,
    "compact": _compact,
    "expire": _expire,
    "retract": _retract,
    "correct": _correct,
    "purge": _purge,
    "amend": _amend,
    "mislabelled": _mislabelled,
    "export": _export,
    "import": _import,
    "fetch": _fetch,
    "publish": _publish,
    "query": _query,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_OPTIONS[parameter.name],
            )
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    arguments.pop("command")(
        SparkSession.getActiveSession() or get_session(), **arguments
    )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in ``tickloom.queries`` that return a DataFrame, keyed by name."""
    modules = (
        import_module(f"{queries.__name__}.{module.name}")
        for module in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") is DataFrame
    }


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _load_watchlist(spark: SparkSession, path: str) -> Watchlist:
    """Load the versioned watchlist that ``watch`` wrote to ``path``, or fall back to Parquet."""
    versioned = StoredWatchlist(spark, path)
    return (
        versioned
        if versioned.exists()
        else partial(_read, spark, path, schemas.WATCHLIST_SCHEMA)
    )


def _open_ticks_with_hourly_sync(
    spark: SparkSession, ticks: str, hourly: str | None
) -> AbstractContextManager[Table]:
    """Return a context manager that yields the tick table and syncs the hourly table, if given."""
    table = tick_table(spark, ticks)
    if hourly is None:
        return nullcontext(table)
    return IncrementalRefresh(series_table(spark, hourly).existing()).following(table)


def _folders(spot: str | None, perp: str | None) -> dict[str, str]:
    if not spot and not perp:
        raise SystemExit("give --spot, --perp or both")
    folders_by_venue = {schemas.SPOT: spot, schemas.PERP: perp}
    return {venue: folder for venue, folder in folders_by_venue.items() if folder}


def _database_from_settings(spark: SparkSession, settings_file: str) -> Database:
    """Build a ``Database`` from a JSON file, which keeps passwords out of the process list."""
    return Database(spark, **json.loads(Path(settings_file).read_text()))

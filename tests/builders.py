"""Builders for small test inputs. All symbols, prices and responses are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom import schemas
from tickloom.sources.datasets import SCHEMAS

START = datetime(2024, 1, 1)
START_MILLIS = 1_704_067_200_000


def at(offset):
    """Parse ``"HH:MM"`` or ``"HH:MM:SS"`` as a time after ``START``; hours may exceed 23."""
    if not isinstance(offset, str):
        return offset
    hours, minutes, seconds = (*map(float, offset.split(":")), 0)[:3]
    return START + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def hour(hour_offset):
    return START + timedelta(hours=hour_offset)


def to_decimal(value):
    return None if value is None else round(Decimal(str(value)), 8)


def tick(
    ts, price, symbol="A", venue="spot", poll_id=1, landed_at=None, **price_overrides
):
    """Build a tick row. All three prices default to ``price``, and ``landed_at`` to ``ts``."""
    return {
        "poll_id": poll_id,
        "venue": venue,
        "symbol": symbol,
        "ts": at(ts),
        **{
            name: to_decimal(price_overrides.get(name, price))
            for name in schemas.PRICE_COLUMNS
        },
        "landed_at": at(landed_at or ts or START),
    }


def make_hourly_row(
    hour_offset, price, version, symbol="A", venue="spot", hour_idx=None
):
    return {
        "venue": venue,
        "symbol": symbol,
        "hour_ts": hour(hour_offset),
        "hour_idx": hour_idx or hour_offset + 1,
        **dict.fromkeys(schemas.PRICE_COLUMNS, price),
        "row_version": version,
    }


def make_poll(poll_id, body, symbol="A", landed_at="00:00"):
    text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "poll_id": poll_id,
        "symbol": symbol,
        "landed_at": at(landed_at),
        "body": text,
    }


def make_spot_body(price, millis=START_MILLIS):
    quote = {"askPrice": str(price), "bidPrice": str(price)}
    return {"quote": quote, "trades": [{"price": str(price), "time": millis}]}


def make_perp_body(price, timestamp="2024-01-01T00:00:00Z"):
    prices = dict.fromkeys(("askPrice", "bidPrice", "lastPrice"), price)
    return {"instruments": [{**prices, "timestamp": timestamp}]}


def market(venue, symbol, base_asset, quote_asset):
    return {
        "venue": venue,
        "symbol": symbol,
        "base_asset": base_asset,
        "quote_asset": quote_asset,
    }


def make_dataframe(spark, rows, schema=schemas.TICKS_SCHEMA):
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def watchlist(spark, *symbols):
    entries = [
        {"venue": venue, "symbol": symbol}
        for venue in schemas.VENUES
        for symbol in symbols
    ]
    return make_dataframe(spark, entries, schemas.WATCHLIST_SCHEMA)


def column(df, name, *order_by):
    """Collect one column into a list, sorted by ``order_by`` (default: the column itself)."""
    return [row[name] for row in df.orderBy(*(order_by or [name])).collect()]


def write_data_folder(folder, **tables):
    """Write the given tables to ``folder`` as Parquet; all other tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))

"""Generate a synthetic data folder from low-cardinality values, so that ties, duplicates, nulls
and boundary values are common. The response bodies are deliberately malformed."""

import json
from datetime import timedelta
from random import Random

from tests.builders import (
    START,
    START_MILLIS,
    to_decimal,
    hour,
    market,
    tick,
    write_data_folder,
)
from tickloom.schemas import PRICE_COLUMNS

VENUE_VALUES = ["spot"] * 5 + ["perp"] * 4 + ["Spot", ""]
SYMBOL_VALUES = ["ZORVKRD"] * 4 + [
    "ZORVKRD ",
    "zorvkrd",
    "",
    "007",
    "7",
    "a/b=%'\"",
    "é",
    "é",
]
PRICE_VALUES = [100] * 12 + [
    105,
    95,
    100.5,
    101,
    0,
    -3,
    None,
    1e-8,
    "9999999999.99999999",
]
PRICE_STRINGS = [
    "1.5",
    " 2.25 ",
    "+3.",
    ".5",
    "1e2",
    "0.000000015",
    "1e10",
    "n/a",
    "",
    "NaN",
    None,
]
EPOCH_MILLIS_VALUES = [START_MILLIS + step * 1_800_000 for step in range(6)] + [
    -1,
    253_402_300_800_000,
    None,
]
ASSET_VALUES = ["KRD", "KRD", "X", "X", "Y", "Z", None]


def write_edge_case_folder(folder, seed=0):
    random = Random(seed)
    series_keys = sorted(
        {(venue, symbol) for venue in VENUE_VALUES for symbol in SYMBOL_VALUES}
    )
    return write_data_folder(
        folder,
        ticks=_with_duplicates(random, [_random_tick(random) for _ in range(2500)]),
        spot_polls=_with_duplicates(
            random, [_random_poll(random, i, _random_spot_body) for i in range(300)]
        ),
        perp_polls=_with_duplicates(
            random, [_random_poll(random, i, _random_perp_body) for i in range(300)]
        ),
        quote_replies=[
            _random_reply(random, i, best_quote=_random_quote(random))
            for i in range(200)
        ],
        trade_replies=[
            _random_reply(random, i, trades=_random_trades(random)) for i in range(200)
        ],
        hourly_prices=[
            _random_hourly_row(random, version) for version in range(-100, 700)
        ],
        watchlist=[
            {"venue": v, "symbol": s} for v, s in random.choices(series_keys, k=45)
        ],
        markets=[
            market(*key, *random.choices(ASSET_VALUES, k=2)) for key in series_keys
        ],
        key_lists=[
            {
                "list_name": name,
                "poll_id": _random_poll_id(random),
                "symbol": _random_symbol(random),
            }
            for name in ["audit", "retract", "extract", "delist", "Audit"] * 3
        ]
        + [{"list_name": name} for name in ("audit", "retract", "extract", "delist")],
        tick_corrections=[
            {
                "correction_id": i,
                "poll_id": _random_poll_id(random),
                "symbol": _random_symbol(random),
            }
            | {name: to_decimal(random.choice([None, 7, 8])) for name in PRICE_COLUMNS}
            for i in range(60)
        ],
    )


def _with_duplicates(random, rows):
    rows = rows + random.choices(rows, k=len(rows) // 5)
    random.shuffle(rows)
    return rows


def _random_symbol(random):
    return random.choice([*SYMBOL_VALUES, None])


def _random_poll_id(random):
    return 2**40 + random.randrange(40)


def _random_tick(random):
    ts = hour(random.choice([*range(12), 15, 30, 998, 1003, 1500, 2015, 2020]))
    ts += timedelta(minutes=random.choice([0, 0, 2, 10, 15, 50]))
    ts += timedelta(microseconds=random.choice([0, -1]))
    delay = timedelta(hours=random.choice([0, 0, 0, 0, 1, 2, 3, -1, 600, 2160]))
    default_price = random.choice(PRICE_VALUES[:14])
    price_overrides = {
        name: random.choice(PRICE_VALUES)
        for name in PRICE_COLUMNS
        if random.random() < 0.3
    }
    return tick(
        ts if random.random() < 0.97 else None,
        default_price,
        _random_symbol(random),
        random.choice(VENUE_VALUES),
        _random_poll_id(random),
        ts + delay,
        **price_overrides,
    )


def _random_poll(random, poll_id, make_body):
    body = json.dumps(make_body(random))
    malformed_bodies = [
        None,
        "",
        " ",
        "[]",
        "null",
        "{}",
        body[:-1],
        body + "x",
        body + body,
        f"[{body}]",
    ]
    return {
        "poll_id": poll_id,
        "symbol": _random_symbol(random),
        "landed_at": hour(random.randrange(60)) + timedelta(microseconds=poll_id),
        "body": body if random.random() < 0.8 else random.choice(malformed_bodies),
    }


def _random_json_list(random, make_entry):
    entries = [
        make_entry() if random.random() < 0.8 else random.choice([None, 5, "x", [], {}])
        for _ in range(random.randrange(4))
    ]
    return (
        entries if random.random() < 0.9 else random.choice([None, "[]", make_entry()])
    )


def _random_json_price(random):
    return random.choice([*PRICE_STRINGS, 4, 2.5, 3.1455e-05, True, [1], {"a": 1}])


def _random_spot_body(random):
    def make_trade():
        time = random.choice(
            [*EPOCH_MILLIS_VALUES, str(START_MILLIS), float(START_MILLIS)]
        )
        return {
            "price": _random_json_price(random),
            random.choice(["time"] * 9 + ["Time"]): time,
        }

    quote = {
        "askPrice": _random_json_price(random),
        "bidPrice": _random_json_price(random),
    }
    return {
        "quote": random.choice([quote] * 9 + [None, {}, []]),
        "trades": _random_json_list(random, make_trade),
    }


def _random_perp_body(random):
    times = [
        "T00:30:00Z",
        "T03:00:00.123456",
        "T09:00:00+05:30",
        "T25:00:00Z",
        "",
        " nonsense",
    ]

    def make_instrument():
        return {
            "symbol": random.choice([*SYMBOL_VALUES, None, 7]),
            "timestamp": random.choice(
                [None, 2024, *(f"2024-01-01{time}" for time in times)]
            ),
            **{
                name: _random_json_price(random)
                for name in ("askPrice", "bidPrice", "lastPrice")
            },
        }

    return {"instruments": _random_json_list(random, make_instrument)}


def _random_reply(random, reply_id, **payload):
    return {
        "reply_id": reply_id,
        "poll_id": _random_poll_id(random),
        "symbol": _random_symbol(random),
        "landed_at": START + timedelta(minutes=random.randrange(13)),
        **payload,
    }


def _random_quote(random):
    quote = {name: random.choice(PRICE_STRINGS) for name in ("ask_price", "bid_price")}
    return quote if random.random() < 0.9 else None


def _random_trades(random):
    trades = [
        {
            "trade_id": random.choice([None, *range(30)]),
            "price": random.choice(PRICE_STRINGS),
            "qty": random.choice(PRICE_STRINGS),
            "time_ms": random.choice(EPOCH_MILLIS_VALUES),
        }
        for _ in range(random.randrange(5))
    ]
    return random.choice([trades] * 8 + [None, [None, *trades]])


def _random_hourly_row(random, version):
    prices = [100.0] * 4 + [100.05, 0.0, -0.0, None, float("nan"), float("inf")]
    hour_offset = random.choice([*range(10), 60, 1003, 3000])
    return {
        "row_version": version,
        "venue": random.choice(VENUE_VALUES),
        "symbol": random.choice([*SYMBOL_VALUES, "no ticks"]),
        "hour_ts": hour(hour_offset),
        "hour_idx": hour_offset + random.choice([1, 1, 2]),
        **{name: random.choice(prices) for name in PRICE_COLUMNS},
    }

"""Tests for response parsing. All bodies are synthetic, and some are deliberately malformed."""

from decimal import Decimal

from tests.builders import (
    START_MILLIS,
    at,
    column,
    make_dataframe,
    make_perp_body,
    make_poll,
    make_spot_body,
    watchlist,
)
from tickloom.plans import responses
from tickloom.schemas import POLLS_SCHEMA


def polls(spark, *bodies):
    return make_dataframe(
        spark,
        [make_poll(poll_id, body) for poll_id, body in enumerate(bodies)],
        POLLS_SCHEMA,
    )


def test_spot_tick_uses_latest_valid_trade(spark):
    trades = [
        {"price": "1", "time": START_MILLIS + 123},
        {"price": "2", "time": START_MILLIS + 123},
        {"price": "3", "time": START_MILLIS},
        {"price": "4", "time": str(START_MILLIS + 999)},
        {"price": "5", "time": START_MILLIS + 999.0},
        {"price": "6", "time": 10**15},
        None,
        "no trade",
    ]
    body = {
        "quote": {"askPrice": "n/a", "bidPrice": 100.5},
        "trades": trades,
        "extra": {},
    }
    (tick,) = responses.spot_ticks(polls(spark, body)).collect()
    assert tick == (
        0,
        "spot",
        "A",
        at("00:00:00.123"),
        None,
        Decimal("100.5"),
        2,
        at("00:00"),
    )


def test_perp_ticks_prefer_instrument_symbol(spark):
    instruments = [
        {"symbol": "B"},
        {"symbol": ""},
        {"symbol": 7},
        {},
        None,
        "no instrument",
    ]
    ticks_df = responses.perp_ticks(polls(spark, {"instruments": instruments}))
    assert column(ticks_df, "symbol") == ["", "A", "A", "B"]


def test_unquoted_json_numbers_keep_decimal_precision(spark):
    expected_by_literal = {
        "1234567890.123456785": "1234567890.12345679",
        "1.234567890123456785e9": "1234567890.12345679",
        "0.1234567849999999999999999999999999999999999999": "0.12345678",
    }
    bodies = [
        f'{{"instruments": [{{"lastPrice" : {literal}}}]}}'
        for literal in expected_by_literal
    ]
    prices = column(
        responses.perp_ticks(polls(spark, *bodies)), "last_price", "poll_id"
    )
    assert prices == [Decimal(price) for price in expected_by_literal.values()]


def test_watchlist_matches_exactly_without_duplicating_rows(spark):
    spot_polls = [
        make_poll(1, make_spot_body(1), symbol)
        for symbol in ("A", "A", "a", "A ", None)
    ]
    polls_by_venue = {
        "spot": make_dataframe(spark, spot_polls, POLLS_SCHEMA),
        "perp": polls(spark, make_perp_body(1)),
    }
    ticks_df = responses.parse_watchlisted_ticks(
        polls_by_venue, watchlist(spark, "A", "A")
    )
    assert column(ticks_df, "venue") == ["perp", "spot", "spot"]


def test_every_poll_produces_tick_or_rejection_reason(spark):
    no_trades_body = {"quote": {}, "trades": []}
    spot_df = polls(
        spark, make_spot_body(1), None, "", "<html>", {"quote": []}, no_trades_body
    )
    perp_df = polls(
        spark, make_perp_body(1), "[]", {"instruments": [None]}, {"Instruments": [{}]}
    )
    reasons = column(
        responses.find_rejected_polls(spot_df, perp_df), "reason", "venue", "poll_id"
    )
    assert reasons[:3] == ["malformed", "no_instrument", "no_instrument"]
    assert reasons[3:] == ["no_body", "no_body", "malformed", "no_quote", "no_trade"]
    assert column(
        responses.spot_ticks(spot_df).union(responses.perp_ticks(perp_df)), "poll_id"
    ) == [0, 0]


def test_field_profile_counts_duplicate_key_once_using_last_value(spark):
    body = '{"quote": {"a": 1, "\\u0061": "1", "b": null, "c": [], "d": {"e": 1}, "f": 1e3}}'
    profile_rows = responses.profile_field_types(
        polls(spark, body), polls(spark)
    ).collect()
    assert sorted(
        (row.field_name, row.json_type, row.record_count) for row in profile_rows
    ) == [
        ("a", "string", 1),
        ("b", "null", 1),
        ("c", "array", 1),
        ("d", "object", 1),
        ("f", "number", 1),
    ]

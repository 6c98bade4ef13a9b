from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql.functions import col, unix_millis

from tests.builders import make_dataframe
from tickloom.functions import documents, times
from tickloom.functions.prices import parse_decimal
from tickloom.schemas import LONG, STRING, TIMESTAMP, build_schema


def apply_column_function(spark, function, inputs, data_type=STRING):
    df = make_dataframe(
        spark, [{"value": value} for value in inputs], build_schema(value=data_type)
    )
    return dict(df.select("value", function(col("value"))).collect())


def test_parse_decimal_rounds_half_up_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        " 1.5 ": "1.5",
        "+2.": "2",
        "-.5": "-0.5",
        "5.6573E-02": "0.056573",
        "0.000000005": "0.00000001",
        "-0.000000005": "-0.00000001",
        "0.0000000049999999999999999999999999999999999999": "0",
        "9999999999.999999994": "9999999999.99999999",
        "0e400": "0",
        "1e-999999999": "0",
    }
    invalid_inputs = [
        "9999999999.999999995",
        "1e10",
        "1e999999999",
        "1,204.50",
        "NaN",
        "Infinity",
    ]
    invalid_inputs += ["", "-", ".", "1.5d", "0x10", "１２", "1\n", None]
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert apply_column_function(spark, parse_decimal, expected) == expected


def test_iso_timestamps_default_to_utc_unless_offset_is_given(spark):
    expected = {
        "2024-04-01T00:02:12.993Z": datetime(2024, 4, 1, 0, 2, 12, 993000),
        "2024-04-01T00:02:12,5": datetime(2024, 4, 1, 0, 2, 12, 500000),
        "2024-04-01T00:02:12.123456789Z": datetime(2024, 4, 1, 0, 2, 12, 123456),
        "2024-04-01T06:00:04+05:30": datetime(2024, 4, 1, 0, 30, 4),
        "2024-04-01T06:00-0100": datetime(2024, 4, 1, 7),
        "2024-04-01T06:00+02": datetime(2024, 4, 1, 4),
        "20240401T000212Z": datetime(2024, 4, 1, 0, 2, 12),
        "20240401T0602-0130": datetime(2024, 4, 1, 7, 32),
        "2024-04-01T05Z": datetime(2024, 4, 1, 5),
        "2024-04-01T05": datetime(2024, 4, 1, 5),
    } | dict.fromkeys(
        ["2024-02-30T00:00:00Z", "2024-04-01", "2024", "now", "T10:00", "", None]
    )
    assert apply_column_function(spark, times.from_iso_text, expected) == expected


def test_epoch_millis_outside_1970_to_9999_are_null(spark):
    expected = {0: 0, 253_402_300_799_999: 253_402_300_799_999}
    expected |= dict.fromkeys([-1, 253_402_300_800_000, 2**63 - 1])
    actual = apply_column_function(
        spark, lambda ms: unix_millis(times.from_epoch_millis(ms)), expected, LONG
    )
    assert actual == expected


def test_time_buckets_are_start_inclusive_before_and_after_epoch(spark):
    expected = {
        datetime(2024, 1, 1, 5): datetime(2024, 1, 1, 5),
        datetime(2024, 1, 1, 5, 59, 59, 999999): datetime(2024, 1, 1, 5),
        datetime(1969, 12, 31, 23, 30): datetime(1969, 12, 31, 23),
    }
    assert (
        apply_column_function(spark, times.floor_time, expected, TIMESTAMP) == expected
    )
    assert apply_column_function(spark, times.utc_date, expected, TIMESTAMP) == {
        ts: ts.date() for ts in expected
    }


def test_instants_default_to_utc(spark):
    aware_datetime = datetime(2024, 3, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    inputs = [date(2024, 3, 1), datetime(2024, 3, 1), aware_datetime]
    row = spark.range(1).select(*map(times.utc_instant, inputs)).first()
    assert set(row) == {datetime(2024, 3, 1)}


def test_parse_json_object_accepts_only_a_single_well_formed_object(spark):
    # Synthetic inputs that are not a single well-formed JSON object.
    invalid_inputs = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},2',
        '{"a":1}]',
        '{"a":[1',
        "{'a':1}",
    ]
    invalid_inputs += [
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '[{"a":1}]',
        '"{}"',
        "null",
        "",
        None,
    ]
    expected = {' {"a":1}\n': ("1",), '{"a":1,"a":2}': ("2",), '{"A":1}': (None,)}
    expected |= {'{"\\u0061":1}': ("1",)} | dict.fromkeys(invalid_inputs)
    documents.allow_duplicate_json_keys(spark)
    actual = apply_column_function(
        spark,
        lambda text: documents.parse_json_object(text, build_schema(a=STRING)),
        expected,
    )
    assert actual == expected

"""Tests for date/time arithmetic and strict JSON parsing. The malformed JSON here is synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, isnotnull, lit, to_json

from tests import checking
from tests.made_up import create_df
from tillhouse.functions import clock, records
from tillhouse.functions.text import normalize_text

JSON_TEXTS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        "-0.5e3",
        '"a"',
        "[]",
        '[{"a": 1}]',
        "{}",
        ' {"a": "x"} ',
        '{"A": 1}',
        '{"a": null}',
    ),
    *(
        '{"a": 1.5, "b": {"c": true}}',
        '{"a": [1, {"x": null}], "b": 3}',
        '{"b": [1], "a": "after"}',
        '{"b": ""}',
    ),
    *(
        '{"\\u0061": "\\u00e9\\n"}',
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
    ),
    *(
        '{"a": 1}]',
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"z": "\t"}',
        '{"z": "\\x"}',
        "nul",
    ),
    *('{"b": {"c": tru}, "a": 1}', '{"z": [1 2], "a": 1}', '{"a": 1} // note'),
    *(
        '{"a": 1}],"x":[1',
        '{"a": 1},{}],"x":[{}',
        '{"a": 1},{}]} x',
        '{"a": 1}],"values":[{"a": 2}',
    ),
]


def evaluate(spark, expression, values, schema="value string") -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0] for row in create_df(spark, rows, schema).select(expression).collect()
    ]


def test_is_json_accepts_only_a_single_complete_value(spark):
    assert evaluate(spark, records.is_json("value"), JSON_TEXTS) == [
        checking.is_json(text) for text in JSON_TEXTS
    ]


def test_with_variant_parses_only_valid_json(spark):
    df = records.with_variant(
        create_df(spark, [(text,) for text in JSON_TEXTS], "value string"),
        "value",
        "parsed",
    )
    parsed = [row[0] for row in df.select(to_json("parsed")).collect()]
    assert [text and [json.loads(text)] for text in parsed] == [
        [json.loads(text)] if checking.is_json(text) else None for text in JSON_TEXTS
    ]


def test_json_fields_are_parsed_as_strings_regardless_of_type(spark):
    def build_expected_row(text):
        value = json.loads(text) if checking.is_json(text) else None
        return (
            isinstance(value, dict),
            checking.get_json_text(value, "a"),
            checking.get_json_text(value, "b", "c"),
        )

    texts_df = create_df(spark, [(text,) for text in JSON_TEXTS], "value string")
    df = records.with_json_object(
        texts_df, "value", records.build_string_schema(["a", "b.c"]), "record"
    )
    assert df.select(isnotnull("record"), "record.a", "record.b.c").collect() == list(
        map(build_expected_row, JSON_TEXTS)
    )


@pytest.mark.parametrize("path", ["", "a..b", "a`b", "it's", "a b"])
def test_invalid_field_paths_are_rejected(path):
    with pytest.raises(ValueError):
        records.build_string_schema([path])


def parse_json_numbers(spark, parse, json_values) -> list:
    df = create_df(
        spark, [(f'{{"n": {value}}}',) for value in json_values], "value string"
    )
    df = records.with_json_object(
        df, "value", records.build_string_schema(["n"]), "record"
    )
    return [
        row[0]
        for row in df.select(parse(col("record.n"), col("value"), lit("$.n"))).collect()
    ]


def test_parse_number_accepts_only_json_numbers_and_decimal_strings(spark):
    valid_cases = {
        '"-12.5"': -12.5,
        "3": 3.0,
        '"+4"': 4.0,
        "1.0E-4": 0.0001,
        "20000000.0": 2e7,
        "1.5e3": 1500.0,
    }
    invalid_values = [
        None,
        "",
        " 1",
        "1 ",
        "1\n",
        "1,5",
        "n/a",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "٣",
        "1.5E3",
        "1.5e3",
        "2.0E7",
    ]
    cases = valid_cases | dict.fromkeys(map(json.dumps, invalid_values))
    assert parse_json_numbers(spark, records.parse_number, cases) == list(
        cases.values()
    )


def test_parse_whole_number_rounds_half_away_from_zero(spark):
    cases = {
        "2.5": 3,
        '"-2.5"': -3,
        "0.49": 0,
        "3.5": 4,
        "2e7": 20_000_000,
        "1.0E30": None,
        '"many"': None,
    }
    assert parse_json_numbers(spark, records.parse_whole_number, cases) == list(
        cases.values()
    )


def test_parse_timestamp_ntz_preserves_wall_clock_time(spark):
    cases = {
        "2026-01-05T10:00:00+09:00": datetime(2026, 1, 5, 10),
        "2026-01-05 10:00:00.1234567Z": datetime(2026, 1, 5, 10, 0, 0, 123456),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys(
            [
                "2026-02-30T10:00:00",
                "2026-01-05",
                "2026-01-05T24:00:00",
                "31.12.2025 10:00",
                "",
                None,
            ]
        ),
    }
    assert evaluate(spark, clock.parse_timestamp_ntz("value"), cases) == list(
        cases.values()
    )


def test_parse_iso_date_requires_exact_format(spark):
    cases = {
        "2026-02-01": date(2026, 2, 1),
        **dict.fromkeys(["2026-2-1", "2026-02-30", " 2026-02-01", "2026-02-01\n"]),
    }
    assert evaluate(spark, clock.parse_iso_date("value"), cases) == list(cases.values())


def test_time_differences_count_unit_boundaries_crossed(spark):
    intervals = [
        (
            datetime(2026, 1, 1, 0, 0, 0, 900_000),
            datetime(2026, 1, 1, 0, 0, 2, 100_000),
        ),
        (datetime(2026, 1, 31, 23, 50), datetime(2026, 2, 1, 0, 10)),
        (
            datetime(1969, 12, 31, 23, 59, 59, 500_000),
            datetime(1970, 1, 1, 0, 0, 0, 400_000),
        ),
        (datetime(2025, 3, 9, 1), datetime(2025, 3, 9, 4)),
    ]
    diff_functions = (
        clock.seconds_between,
        clock.elapsed_seconds,
        clock.days_between,
        clock.months_between,
    )
    differences = array(*(diff_fn("a", "b") for diff_fn in diff_functions))
    assert evaluate(
        spark, differences, intervals, "a timestamp_ntz, b timestamp_ntz"
    ) == [
        [2, 1, 0, 0],
        [1200, 1200, 1, 1],
        [1, 0, 1, 1],
        [10800, 10800, 0, 0],
    ]


def test_ntz_timestamps_round_trip_through_utc(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30),
        datetime(1969, 7, 20),
    ]
    assert (
        evaluate(
            spark,
            clock.to_utc_ntz(clock.from_utc_ntz("value")),
            timestamps,
            "value timestamp_ntz",
        )
        == timestamps
    )


def test_normalize_text_lowercases_only_ascii(spark):
    assert evaluate(spark, normalize_text("value"), [" Ann@X ", "ÉK", "\tA"]) == [
        "ann@x",
        "ÉK",
        "\ta",
    ]

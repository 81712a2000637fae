"""Tests for column expressions. Malformed inputs are synthetic and cover the edge cases of each format."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimstrata.functions import claims, dates, numbers
from claimstrata.functions.csv_fields import field_text, split_line
from claimstrata.functions.json_objects import parse_json_object, json_text
from claimstrata.functions.md4 import md4, md4_of_batch
from tests import plain
from tests.comparing import collect_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, configure, request):
    """Assert that a function maps each input to its expected value, and null to null unless overridden."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(function, cases, dtype=pa.string()):
        cases = {None: None} | cases
        input_df = spark.createDataFrame(
            pa.table({"value": pa.array(list(cases), dtype)})
        )
        results = [
            row[0] for row in collect_tuples(input_df.select(function(F.col("value"))))
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def map_to_nulls(*inputs):
    return dict.fromkeys(inputs)


def test_claim_number_strips_only_leading_ascii_letters_and_underscores(check):
    cases = {
        "CL_12": "12",
        "A_1_B2": "1_B2",
        "CL-1": "-1",
        "ABC": "",
        "007": "007",
        " CL_1": " CL_1",
        "Ä_1": "Ä_1",
    }
    check(claims.claim_number, cases)


def test_type_label(check):
    check(
        claims.type_label,
        {1: "Private", 2: "Corporate", 99: "Unknown", None: "Unknown"},
        pa.int64(),
    )


def test_direction_is_case_sensitive_and_coinsurance_takes_precedence(check):
    check(
        claims.direction,
        {
            "CL_1": "COINSURANCE",
            "1_RX": "REINSURANCE",
            "RX_CL1": "COINSURANCE",
            "cl_1": None,
        },
    )


def test_source_date_accepts_only_valid_calendar_dates(check):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = product(
        (0, 1, 1582, 1900, 2000, 2023, 2024, 9999),
        range(14),
        (0, 1, 10, 28, 29, 30, 31, 32),
    )
    check(
        dates.source_date,
        {f"{d:02}.{m:02}.{y:04}": date_or_none(y, m, d) for y, m, d in date_parts},
    )


def test_iso_conversion_accepts_only_valid_calendar_dates(check):
    def iso_date_or_none(year, month, day):
        try:
            return date(year, month, day).isoformat()
        except ValueError:
            return None

    date_parts = product(
        (0, 1, 1582, 1900, 2000, 2023, 2024, 9999), range(14), range(33)
    )
    cases = {
        f"{d:02}.{m:02}.{y:04}": iso_date_or_none(y, m, d) for y, m, d in date_parts
    }
    check(dates.source_date_as_iso, cases)
    check(
        dates.source_time_as_iso,
        {f"{text} 23:59": day and f"{day} 23:59:00" for text, day in cases.items()},
    )


def test_source_date_rejects_other_formats(check):
    invalid = (
        "1.2.2021",
        "01.02.21",
        "2021-02-01",
        "01/02/2021",
        " 01.02.2021",
        "01.02.2021\n",
        "٠١.02.2021",
        "",
    )
    check(
        dates.source_date_as_iso, {"01.02.0021": "0021-02-01"} | map_to_nulls(*invalid)
    )


def test_source_time_is_utc_even_in_session_timezone_dst_gap(check):
    invalid = map_to_nulls(
        "28.03.2021 24:00",
        "28.03.2021 02:60",
        "28.03.2021 2:30",
        "28.03.2021 02:30:00",
        "28.03.2021",
    )
    check(
        dates.source_time_as_iso, {"28.03.2021 02:30": "2021-03-28 02:30:00"} | invalid
    )
    valid = {
        "28.03.2021 02:30": datetime(2021, 3, 28, 2, 30, tzinfo=UTC),
        "01.01.0001 00:00": datetime(1, 1, 1, tzinfo=UTC),
        "31.12.9999 23:59": datetime(9999, 12, 31, 23, 59, tzinfo=UTC),
    }
    check(dates.source_time, valid | invalid)


def test_silver_dates_are_parsed_strictly(check):
    check(
        dates.iso_date,
        {"2024-02-29": date(2024, 2, 29)}
        | map_to_nulls("2023-02-29", "2024-2-9", "2024-02-29T"),
    )
    valid = {"2024-02-29 12:00:59": datetime(2024, 2, 29, 12, 0, 59, tzinfo=UTC)}
    check(
        dates.iso_time,
        valid
        | map_to_nulls(
            "2024-02-29 12:00:60", "2024-02-29T12:00:00", "2024-02-29 12:00"
        ),
    )


def test_iso_instant_applies_utc_offset(check):
    texts = (
        "2024-01-02T03:04:05Z",
        "2024-01-02T03:04:05.5+02:00",
        "2024-01-02T03:04:05.000001-23:59",
    )
    cases = {
        text: datetime.fromisoformat(text)
        for text in (*texts, "2024-01-02T03:04:05-00:30")
    }
    cases["2024-01-02T03:04:05"] = cases[texts[0]]
    invalid = (
        "2024-01-02T03:04:05.",
        "2024-01-02T03:04:05.1234567",
        "2024-01-02T03:04:05+0200",
        "2024-01-02 03:04:05",
    )
    check(dates.iso_instant, cases | map_to_nulls(*invalid))


def test_utc_day_rounds_down_before_and_after_epoch(check):
    timestamps = (
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2024, 6, 30, 23, 30, tzinfo=UTC),
    )
    check(
        dates.utc_day,
        {timestamp: timestamp.date() for timestamp in timestamps},
        pa.timestamp("us", "UTC"),
    )


def test_strict_integer(check):
    cases = {"+1": 1, "-007": -7, "0" * 30 + "5": 5, str(-(2**63)): -(2**63)}
    check(
        numbers.strict_integer,
        cases | map_to_nulls(str(2**63), "1.0", " 1", "1\n", "1e3", "١", "-", ""),
    )


def test_strict_decimal_rounds_half_away_from_zero(check):
    cases = {
        "1.000005": "1.00001",
        "-1.000005": "-1.00001",
        "0." + "9" * 50: "1",
        "+7": "7",
    }
    cases = {text: Decimal(value) for text, value in cases.items()}
    check(
        numbers.strict_decimal,
        cases | map_to_nulls("99999999999.999995", "9" * 50, "1.", ".5", "1,5", "1e3"),
    )


def test_money_rounds_shortest_decimal_representation(check):
    cases = {
        1.000005: Decimal("1.00001"),
        -0.000005: Decimal("-0.00001"),
        4e-6: Decimal(0),
    }
    check(
        numbers.money,
        cases | map_to_nulls(1e11, float("nan"), float("-inf")),
        pa.float64(),
    )


def test_split_line_matches_reference_csv_parser(check):
    lines = [
        "".join(characters)
        for length in range(7)
        for characters in product('a,"', repeat=length)
    ]
    lines += [' a ,\\," b",損', '"' + 'x""' * 20_000 + '",y', '"' + "x," * 20_000]
    check(
        lambda line: F.transform(split_line(line), field_text),
        {line: plain.parse_csv_fields(line) for line in lines},
    )


def test_json_text_extracts_only_top_level_strings(check):
    cases = {
        '{"D":"a\\u0062"}': "ab",
        ' {\n"D": ""} ': "",
        '{"D":"x","D":"y"}': "y",
        '{"D":"12"}': "12",
    }
    invalid = (
        '{"D":12}',
        '{"D":null}',
        '{"D":["x"]}',
        '{"d":"x"}',
        '{"In":{"D":"x"}}',
        '{"D":"x","D":true}',
    )
    check(
        lambda body: json_text(parse_json_object(body, ["D"])["D"]),
        cases | map_to_nulls(*invalid),
    )


def test_json_body_must_be_exactly_one_object(check):
    invalid = (
        '{"D":"x"',
        '{"D":"x"} more',
        '{"D":"x"},{}',
        '[{"D":"x"}]',
        "{'D':'x'}",
        "null",
        '"x"',
        "<p>",
        "",
        None,
    )
    check(
        lambda body: parse_json_object(body, ["D"]).isNotNull(),
        {"{}": True} | dict.fromkeys(invalid, False),
    )


# Test vectors from RFC 1320.
MD4_VECTORS = {
    "": "31d6cfe0d16ae931b73c59d7e0c089c0",
    "a": "bde52cb31de33e46245e05fbdbd6fb24",
    "abc": "a448017aaf21d8525fc10ae87aa6729d",
    "message digest": "d9130a8164549fe818874806e1c7014b",
    "abcdefghijklmnopqrstuvwxyz": "d79e1c308aa5bbcdeea8ed63df412da9",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789": "043f8582f241db351ce627e153e7f0e4",
    "1234567890" * 8: "e33b4ddc9c38f2199c3e7b164fcc0536",
}


def test_md4_matches_rfc_test_vectors(check):
    assert {text: plain.md4(text) for text in MD4_VECTORS} == MD4_VECTORS
    check(md4, MD4_VECTORS)


def test_md4_handles_lengths_around_block_boundaries():
    texts = ["x" * length for length in (*range(200), 2000)]
    random.Random(0).shuffle(texts)
    assert md4_of_batch(pa.array(texts)).to_pylist() == list(map(plain.md4, texts))


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text(max_size=80), max_size=12), st.integers(0, 3))
def test_md4_handles_sliced_batches(texts, start):
    expected = [None if text is None else plain.md4(text) for text in texts[start:]]
    assert md4_of_batch(pa.array(texts, pa.string())[start:]).to_pylist() == expected

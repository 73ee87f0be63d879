"""Tests for parsing IDs, dates, timestamps and numbers from strings. Malformed values are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.functions.parsing import (
    parse_as,
    parse_date,
    parse_id,
    parse_score,
    parse_timestamp,
)
from martwright.sources.schemas import BIGINT, DOUBLE, INT, TEXT
from tests.support import assert_maps, evaluate, settings


@pytest.fixture(autouse=True, params=[True, False], ids=["ansi", "lenient"])
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_id_accepts_padded_and_float_formatted_values(spark):
    valid = {"7": 7, "7.0": 7, "  007.0 ": 7, "-3": -3, "9" * 18: 10**18 - 1}
    invalid = [None, "", "abc", "7.5", "7.00", "+7", "7\n", "\t7", "1e3", "9" * 19, "٧"]
    assert_maps(spark, parse_id, TEXT, valid | dict.fromkeys(invalid))


def test_parse_date_drops_valid_time_component(spark):
    valid = dict.fromkeys(
        ["2028-02-29", "2028-02-29 23:59:59", "2028-02-29T00:00:00"], date(2028, 2, 29)
    )
    invalid = [
        None,
        "2026-02-29",
        "2026-3-4",
        "14/03/2026",
        " 2026-01-01",
        "2026-01-01 24:00:00",
        "0000-01-01",
    ]
    assert_maps(spark, parse_date, TEXT, valid | dict.fromkeys(invalid))


def test_parse_timestamp_accepts_iso_and_day_first_formats(spark):
    valid = ["2025-04-03T10:05:00Z", "2025-04-03 10:05:00", "03/04/2025 10:05"]
    invalid = [
        "31/02/2025 10:05",
        "3/4/2025 10:05",
        "2025-04-03T10:05:00.5Z",
        "2025-04-03T10:05:00",
        None,
    ]
    expected = dict.fromkeys(valid, datetime(2025, 4, 3, 10, 5)) | dict.fromkeys(
        invalid
    )
    assert_maps(spark, parse_timestamp, TEXT, expected)


def test_parse_timestamp_preserves_time_in_dst_gap(spark):
    assert_maps(
        spark,
        parse_timestamp,
        TEXT,
        {"2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30)},
    )


def test_parse_timestamp_accepts_custom_formats(spark):
    expected = {
        "03.04.2025": datetime(2025, 3, 4),
        "03x04x2025": None,
        "20250304 1005": datetime(2025, 3, 4, 10, 5),
    }
    assert_maps(
        spark,
        lambda col: parse_timestamp(col, ["MM.dd.yyyy", "yyyyMMdd HHmm"]),
        TEXT,
        expected,
    )


def test_parse_timestamp_matches_python_on_fuzzed_input(spark):
    formats = ["%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M:%S", "%d/%m/%Y %H:%M"]
    rng = random.Random(3)

    def fuzz_timestamp():
        characters = list(
            datetime(2024, 2, 29, 23, 59, 59).strftime(rng.choice(formats))
        )
        for _ in range(rng.randrange(3)):
            characters[rng.randrange(len(characters))] = rng.choice(
                "0123456789 +-./:TZ"
            )
        return "".join(characters)

    def parse_with_python(text):
        for fmt in formats:
            try:
                timestamp = datetime.strptime(text, fmt)
            except ValueError:
                continue
            if timestamp.strftime(fmt.replace("%Y", f"{timestamp.year:04}")) == text:
                return timestamp
        return None

    inputs = [fuzz_timestamp() for _ in range(3000)]
    assert evaluate(spark, parse_timestamp, TEXT, inputs) == [
        parse_with_python(text) for text in inputs
    ]


def test_scores_are_range_checked_before_rounding(spark):
    valid = {
        "0": Decimal("0.0"),
        "89.25": Decimal("89.3"),
        "034.94": Decimal("34.9"),
        "100.00": Decimal("100.0"),
    }
    invalid = ["100.04", "-5", "5.", ".5", " 50", "absent", "9" * 40, None]
    assert_maps(spark, parse_score, TEXT, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            BIGINT,
            {
                "2": 2,
                "2.0": 2,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "2.5": None,
                "x": None,
            },
        ),
        (INT, {"2": 2, str(2**31): None}),
        (DOUBLE, {"2": 2.0, " -.5e1 ": -5.0, "1f": None, "NaN": None, "1e999": None}),
    ],
)
def test_parse_as_converts_to_declared_type(spark, data_type, expected):
    assert_maps(spark, lambda col: parse_as(col, data_type), TEXT, expected)

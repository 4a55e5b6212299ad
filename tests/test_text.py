"""Tests for the strict string parsers. All malformed values are synthetic."""

from datetime import date, datetime

import numpy as np
import pytest

from yieldcast.functions import text
from yieldcast.session import create_small_dataframe


def read(spark, expression: str, values, data_type: str = "string") -> dict:
    df = create_small_dataframe(
        spark, [[value] for value in values], f"cell {data_type}"
    )
    return dict(df.selectExpr("cell", expression).collect())


@pytest.mark.parametrize(
    ("reader", "accepted", "refused"),
    [
        (
            text.plain_decimal,
            {
                "12": 12,
                "-0.5": -0.5,
                "+007.250": 7.25,
                "  3.5 ": 3.5,
                "0" * 400 + "1": 1,
            },
            [
                None,
                "",
                "NaN",
                "1e3",
                "12d",
                "12,5",
                "17#",
                ".5",
                "5.",
                "5\n",
                "5\xa0",
                "５",
                "9" * 400,
            ],
        ),
        (
            text.exact_date,
            {"2020-02-29": date(2020, 2, 29)},
            [
                "2021-02-29",
                "2021-11-31",
                "2021-1-01",
                "2021-01-01 x",
                " 2021-01-01",
                "0000-01-01",
            ],
        ),
        (
            text.exact_timestamp,
            {"2021-03-28 02:30:59": datetime(2021, 3, 28, 2, 30, 59)},
            [
                "2021-03-01 24:00:00",
                "2021-03-01 23:59:60",
                "2021-03-01T01:00:00",
                "2021-03-01",
            ],
        ),
        (text.exact_hour, {"00": 0, "23": 23}, ["24", "7", " 07", "-1"]),
        (
            text.clock_seconds,
            {"1:2:3": 3723, "13:60:00": 50400},
            ["1:2", "1:2:3:4", "100:0:0", "--"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_parsers_accept_only_the_exact_format(spark, reader, accepted, refused):
    assert read(
        spark, reader("cell"), [*accepted, *refused]
    ) == accepted | dict.fromkeys(refused)


def test_coordinates_are_formatted_without_scientific_notation(spark):
    values = [24.0, -0.35, 120.52, 0.001, 0.0005, -1.25e-7, 1e7, 12345678.9, 3e12]
    expected = {value: np.format_float_positional(value, trim="0") for value in values}
    assert read(spark, text.format_decimal("cell"), values, "double") == expected


def test_location_key_preserves_sign_and_normalizes_negative_zero(spark):
    keys = read(spark, text.location_key("24D", "cell"), [-0.35, -0.0, None], "double")
    assert list(keys.values()) == ["24.0--0.35", "24.0-0.0", None]

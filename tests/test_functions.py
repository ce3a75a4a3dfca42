"""Tests for column expressions on hand-picked and random strings. Malformed input is synthetic."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from matchframe.functions.numbers import (
    format_fixed_point,
    rounded_percentage,
    season_label,
)
from matchframe.functions.parsing import (
    parse_count,
    parse_date,
    split_fields,
    text_or_null,
)
from matchframe.sources.tables import small_table
from tests import brute_force
from tests.comparison import to_tuples


def apply_column_function(spark, function, values, value_type="string") -> dict:
    df = small_table(spark, f"value {value_type}", [[value] for value in values])
    return dict(to_tuples(df.select("value", function(F.col("value")).alias("result"))))


def generate_random_strings(
    tokens: list[str], max_tokens: int, count: int = 3_000
) -> set[str]:
    rng = random.Random(0)
    return {
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens))) for _ in range(count)
    }


def test_parse_date_accepts_all_supported_formats(spark):
    expected_date = dt.date(2005, 8, 13)
    expected = {
        **dict.fromkeys(
            ["13/08/2005", "13/08/05", "2005-08-13", "13-08-2005", "13-8-05"],
            expected_date,
        ),
        " \t2005-8-13\N{NO-BREAK SPACE}\n": expected_date,
        "05-08-13": dt.date(2013, 8, 5),
        "29/02/00": dt.date(2000, 2, 29),
        "01/01/50": dt.date(2050, 1, 1),
        "01/01/51": dt.date(1951, 1, 1),
        "01/01/2051": dt.date(2051, 1, 1),
    }
    assert apply_column_function(spark, parse_date, expected) == expected


def test_parse_date_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "31/02/2010",
        "2005-08-13 15:00",
        "13/08-2005",
        "2005/08/13",
        "13.08.2005",
    ]
    texts += [
        "1/1/205",
        "1/1/5",
        "3 Mar 2010",
        "2005",
        "2005-08",
        "1/1/0000",
        "13/ 8/2005",
    ]
    assert apply_column_function(spark, parse_date, texts) == dict.fromkeys(texts)


def test_parse_date_matches_reference_on_random_input(spark):
    rng = random.Random(0)
    numbers = [
        "0",
        "1",
        "02",
        "12",
        "13",
        "29",
        "31",
        "50",
        "51",
        "100",
        "0001",
        "1900",
        "2024",
    ]
    texts = {
        "".join(
            rng.choice(choices) for choices in (numbers, "--/", numbers, "--/", numbers)
        )
        for _ in range(5_000)
    }
    assert apply_column_function(spark, parse_date, texts) == {
        t: brute_force.to_date(t) for t in texts
    }


def test_parse_count_matches_reference_on_random_input(spark):
    tokens = [
        "0",
        "7",
        "1234",
        ".0",
        ".",
        "-",
        "+",
        " ",
        "\n",
        "e",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    texts = generate_random_strings(tokens, 4) | {
        "",
        "999999999",
        "999999999.0",
        "1000000000",
        "0000000001",
    }
    assert apply_column_function(spark, parse_count, texts) == {
        t: brute_force.to_count(t) for t in texts
    }


def test_only_exact_null_tokens_become_null(spark):
    null_tokens = ["", "NA", "N/A", "NaN", "null"]
    non_null_tokens = [" ", "na", "NULL", " NA", "-"]
    expected = {
        **dict.fromkeys(null_tokens),
        **{text: text for text in non_null_tokens},
    }
    assert apply_column_function(spark, text_or_null, expected) == expected


def test_split_fields_matches_csv_module_on_random_input(spark):
    lines = generate_random_strings(
        ["a", "é", ",", ",", '"', '"', '""', " ", "\\", "\r", "\x85"], 12
    )
    assert apply_column_function(spark, split_fields, lines) == {
        t: brute_force.split_line(t) for t in lines
    }


def test_split_fields_handles_very_long_quoted_field(spark):
    field = 'a, "b" ' * 100_000
    line = '1,"' + field.replace('"', '""') + '",2'
    assert apply_column_function(spark, split_fields, [line]) == {
        line: ["1", field, "2"]
    }


def test_percentages_round_exact_ratio_half_up(spark):
    def expected_percentage(numerator: int) -> float:
        return float(
            (Decimal(100 * numerator) / 4_000).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )

    numerators = range(4_001)
    actual = apply_column_function(
        spark, lambda col: rounded_percentage(col, lit(4_000)), numerators, "bigint"
    )
    assert actual == {
        numerator: expected_percentage(numerator) for numerator in numerators
    }


def test_format_fixed_point_rounds_half_away_from_zero(spark):
    expected = {
        0.3205: "0.321",
        -0.3205: "-0.321",
        0.32: "0.320",
        -0.0004: "0.000",
        0.0: "0.000",
    }
    assert (
        apply_column_function(
            spark, lambda value: format_fixed_point(value, 3), expected, "double"
        )
        == expected
    )


def test_season_label_wraps_at_century_boundary(spark):
    expected = {1999: "99/00", 2005: "05/06", 2009: "09/10"}
    assert apply_column_function(spark, season_label, expected, "bigint") == expected

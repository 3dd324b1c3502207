"""Test column expressions against plain Python. Inputs are synthetic, and many are intentionally malformed."""

import csv
import datetime
import math
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import array, col, length, size, transform, trim

from orderloom.functions import dates, money, numbers, text
from orderloom.functions.draws import DeterministicRandom
from orderloom.sources.tables import create_local_dataframe
from tests.helpers import assert_frequencies, all_strings

WHITESPACE_CHARS = [
    character for character in map(chr, range(0x3001)) if character.isspace()
]


@pytest.fixture
def apply(spark):
    """Return a function that evaluates a column expression over rows or scalars, preserving input order."""

    def evaluate(column, schema, rows):
        indexed_rows = [
            (index, *(row if isinstance(row, tuple) else [row]))
            for index, row in enumerate(rows)
        ]
        df = create_local_dataframe(
            spark, f"row_no int, {schema}", indexed_rows
        ).repartition(2)
        return [value for _, value in sorted(df.select("row_no", column).collect())]

    return evaluate


def decimal_round_half_up(value, places):
    return Decimal(str(value)).quantize(Decimal(10) ** -places, ROUND_HALF_UP)


def test_strip_matches_python_str_strip(apply):
    padded = [
        f"{pad}a{pad}é{pad}{pad}"
        for pad in [*WHITESPACE_CHARS, "\u200b", "\ufeff", "\x00", "\u180e"]
    ]
    samples = padded + all_strings(" \t\u00a0a\U0001f600", 4)
    assert apply(text.strip(col("x")), "x string", samples) == [
        sample.strip() for sample in samples
    ]


def test_split_plain_with_trim_strips_every_field(apply):
    samples = all_strings(", \u2003é", 6) + [
        f"{pad}a{pad},{pad}b{pad}c" for pad in WHITESPACE_CHARS
    ]
    fields = transform(text.split_plain(col("x")), lambda field: trim(field))
    assert apply(fields, "x string", samples) == [
        [field.strip() for field in line.split(",")] for line in samples
    ]


def test_long_lines_parse_in_linear_time_without_truncation(apply):
    samples = [
        "a" + "\t" * 400_000 + "b",
        "é " * 200_000 + "z",
        '"' + '""' * 200_000 + '"',
        '"a",' * 100_000 + "z",
    ]
    x = col("x")
    sizes = array(
        length(text.strip(x)), size(text.split_plain(x)), size(text.split_quoted(x))
    )
    assert apply(sizes, "x string", samples) == [
        [len(line), *[line.count(",") + 1] * 2] for line in samples
    ]


def test_split_quoted_matches_strict_csv_reader(apply):
    def parse_csv_line(line):
        try:
            return next(csv.reader([line], strict=True)) or [""]
        except csv.Error:
            return None

    samples = all_strings('",a ', 6)
    fields = transform(text.split_quoted(col("x")), lambda field: text.unquote(field))
    assert apply(fields, "x string", samples) == [
        parse_csv_line(line) for line in samples
    ]


def test_title_case_matches_python_str_title(apply):
    samples = [
        "wall-art",
        "baker's",
        "3d",
        "LOOSE tea",
        "éclair à la crème",
        "a_b",
        "茶tea",
        "ЧАЙ-сет",
        "straße",
        "",
    ]
    assert apply(text.title_case(col("x")), "x string", samples) == [
        sample.title() for sample in samples
    ]


def test_format_padded_id_pads_without_truncating(apply):
    assert apply(text.format_padded_id("P", col("x"), 4), "x bigint", [7, 123456]) == [
        "P0007",
        "P123456",
    ]


def test_to_integer_accepts_only_ascii_integers_within_64_bits(apply):
    cases = {"2": 2, "+3": 3, "-0": 0, "007": 7, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys(
        [str(2**63), "2.0", "1e2", "two", "", "1_0", "٣", "2L", "2\n"]
    )
    assert apply(numbers.to_integer(col("x")), "x string", cases) == list(
        cases.values()
    )


def test_to_number_accepts_only_finite_decimals(apply):
    cases = {".5": 0.5, "5.": 5.0, "1E2": 100.0, "-1.25e-1": -0.125, "1e-999": 0.0}
    cases |= dict.fromkeys(
        [
            "nan",
            "inf",
            "1e999",
            "-1e999",
            "7.5d",
            "0x1p3",
            "1_0",
            "$1",
            "",
            ".",
            "1e",
            "1,0",
        ]
    )
    assert apply(numbers.to_number(col("x")), "x string", cases) == list(cases.values())


def test_format_double_matches_python_repr(apply):
    rng = random.Random(1)
    samples = [
        0.0,
        30.0,
        1e-5,
        2.5e-7,
        1e-4,
        0.001,
        0.002,
        1e7,
        9999999999.5,
        0.1 + 0.2,
        5e-324,
    ]
    samples += [2.0**power for power in range(-60, 34)]
    samples += [
        float(f"{10 ** rng.uniform(-9, 10):.{rng.randint(1, 17)}g}")
        for _ in range(3000)
    ]
    assert apply(numbers.format_double(col("x")), "x double", [-0.0, *samples]) == [
        "0.0",
        *map(repr, samples),
    ]


def test_revenue_is_exact_for_typical_and_extreme_orders(apply):
    def compute_expected_revenue(quantity, price, discount):
        with localcontext(prec=60):
            amount = decimal_round_half_up(
                quantity
                * decimal_round_half_up(price, 4)
                * (1 - decimal_round_half_up(discount, 4)),
                2,
            )
        return amount if amount < 10**16 else None

    rng = random.Random(2)
    orders = [
        (1, 2.675, 0.0),
        (1, 0.25, 0.5),
        (5, 50.0, 1.0),
        (100, 0.00005, 0.0),
        (10**16 - 1, 1.0, 0.0),
    ]
    orders += [
        (10**16, 1.0, 0.0),
        (2**63 - 1, 9999999999.0, 0.0),
        (2**63 - 1, 9999999999.99995, 1.0),
    ]
    for _ in range(3000):
        price = round(10 ** rng.uniform(0, 9.9), rng.randint(0, 6))
        orders.append(
            (
                rng.choice([1, 3, rng.randint(1, 10**9)]),
                price,
                round(rng.random(), rng.randint(1, 6)),
            )
        )
    schema = "quantity bigint, unit_price double, discount double"
    assert apply(money.revenue(), schema, orders) == [
        compute_expected_revenue(*order) for order in orders
    ]


def test_rounded_ratio_rounds_half_up_only_once(apply):
    cases = [
        (Decimal("0.05"), 2),
        (Decimal("10"), 3),
        (Decimal("49999999.99"), 10**10),
        (Decimal("7"), 0),
    ]
    ratios = apply(
        money.rounded_ratio(col("x"), col("n")), "x decimal(28,2), n bigint", cases
    )
    assert ratios == [Decimal("0.03"), Decimal("3.33"), 0, 0]


def test_order_day_accepts_only_valid_iso_dates(apply):
    cases = {
        date_str: datetime.date.fromisoformat(date_str)
        for date_str in ["2024-02-29", "0001-01-01", "1582-10-10"]
    }
    cases |= dict.fromkeys(
        [
            "2023-02-29",
            "0000-01-01",
            "2024-3-5",
            "2024/03/15",
            "2024-03-15 ",
            "2024-03-15\n",
            "",
        ]
    )
    assert apply(dates.order_day(), "date string", cases) == list(cases.values())


def test_random_values_follow_weights_and_are_independent(spark):
    rng = DeterministicRandom(5, "id")
    weights = {"a": 70, "b": 25, "c": 5}
    pairs = (
        spark.range(40_000)
        .select(rng.weighted("first", weights), rng.between("second", 1, 3))
        .collect()
    )
    probabilities = {
        (letter, number): weight / 300
        for letter, weight in weights.items()
        for number in (1, 2, 3)
    }
    assert math.isclose(sum(probabilities.values()), 1)
    assert_frequencies(Counter(map(tuple, pairs)), probabilities)

"""Column expressions. The malformed values are made up for the tests."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest

from tallyhouse.functions import money
from tallyhouse.functions.csv_fields import header_names, split_fields
from tallyhouse.functions.fingerprints import fingerprint
from tallyhouse.functions.parsing import parse_date, parse_decimal, parse_integer
from tallyhouse.functions.text import (
    ascii_snake_case,
    folded,
    equals_ignore_case,
    snake_case,
)
from tests.support import table


def evaluate(spark, column_fn, inputs):
    result_df = table(spark, text=list(inputs)).select("text", column_fn("text"))
    return dict(result_df.collect())


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_parse_date_accepts_only_valid_dates_in_feed_format(spark, any_ansi_mode):
    valid = {
        "1/2/2023": date(2023, 1, 2),
        " 01/02/2023  ": date(2023, 1, 2),
        "2/29/2024": date(2024, 2, 29),
        "1/1/1900": date(1900, 1, 1),
        "12/31/9999": date(9999, 12, 31),
    }
    invalid = [
        "2/29/2023",
        "13/1/2023",
        "0/1/2023",
        "1/2/23",
        "1/2/20233",
        "001/2/2023",
        "",
    ]
    invalid += ["2023-01-02", "1/2/2023\n", "\t1/2/2023", "1/1/0000", "١/٢/٢٠٢٣", None]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parse_date, expected) == expected


def test_parse_date_is_strict_with_custom_formats(spark):
    day = date(2024, 10, 3)
    expected = {
        "2024-10-03": day,
        "3.10.2024": day,
        "2024-10-3": None,
        "3x10x2024": None,
    }
    formats = ["yyyy-MM-dd", "d.M.yyyy"]
    assert (
        evaluate(spark, lambda column: parse_date(column, formats), expected)
        == expected
    )
    with pytest.raises(ValueError, match="yy"):
        parse_date("text", ["M/d/yy"])


def test_parse_decimal_accepts_only_plain_notation(spark, any_ansi_mode):
    valid = {
        "1": 1.0,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "007": 7.0,
        "9" * 30: 1e30,
    }
    invalid = [
        "",
        ".",
        "-",
        "1.2.3",
        "1e3",
        "NaN",
        "Infinity",
        "12d",
        "0x1p3",
        "1,5",
        "$1",
    ]
    expected = valid | dict.fromkeys([*invalid, "- 1", "1\n", "\xa01", "٣", None])
    assert evaluate(spark, parse_decimal, expected) == expected


def test_parse_integer_accepts_only_int32_values(spark, any_ansi_mode):
    valid = {" +3 ": 3, "-2147483648": -(2**31), "0000000000007": 7}
    expected = valid | dict.fromkeys(
        ["2147483648", "3.0", "3 pcs", "two", "", "3\t", None]
    )
    assert evaluate(spark, parse_integer, expected) == expected


def test_text_comparison_and_normalization(spark):
    matches = {"yEs": True, " yes": False, "yes\n": False, "yess": False, "yeſ": False}
    assert (
        evaluate(spark, lambda column: equals_ignore_case(column, "yes"), matches)
        == matches
    )
    names = {"  Émile   KO ": "émile ko", "a\xa0 b": "a\xa0 b"}
    assert evaluate(spark, folded, names) == names
    headers = {"Sub-Category": "sub_category", " A  b.c": "_a__b.c"}
    assert evaluate(spark, snake_case, headers) == headers
    assert evaluate(spark, ascii_snake_case, headers) == headers


def test_only_equal_rows_share_a_fingerprint(spark):
    field_values = [None, "", "-", ":", "0", "0:", "1:a", "a", "a:"]
    rows = list(product(field_values, repeat=3))
    duplicated_df = table(spark, **dict(zip("abc", zip(*rows, *rows))))
    assert duplicated_df.select(fingerprint("abc")).distinct().count() == len(rows)


@pytest.mark.parametrize(
    "amounts, expected",
    [
        ([1.005], 1.01),
        ([-1.005], -1.01),
        ([0.1] * 10 + [0.005], 1.01),
        ([1e15, 0.005, -1e15], 0.01),
        ([0.004999999], 0.0),
        ([0.0049999999999], 0.0),
        ([0.005, -1e-20], 0.0),
        ([0.0024999999999996, 0.0025000000000004], 0.01),
        ([2e18, 10.0], 2e18),
    ],
)
def test_money_total_sums_exactly_and_rounds_half_away_from_zero(
    spark, amounts, expected
):
    assert (
        table(spark, amount=amounts).agg(money.total("amount")).first()[0] == expected
    )


def test_two_stage_sum_matches_decimal_arithmetic(spark):
    rng = random.Random(7)
    amounts = [Decimal(rng.randrange(-(10**8), 10**8) * 5) / 1000 for _ in range(3000)]
    groups = [i % 100 for i in range(len(amounts))]
    salts = [rng.randrange(4) for _ in amounts]
    df = table(spark, group=groups, part=salts, amount=list(map(float, amounts)))
    partial_df = df.groupBy("group", "part").agg(
        money.exact_sum("amount").alias("amount")
    )
    assert dict(
        partial_df.groupBy("group").agg(money.total(money.Subtotal("amount"))).collect()
    ) == {
        group: float(sum(amounts[group::100]).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for group in range(100)
    }


def test_subtotals_and_means_are_rounded_only_once(spark):
    df = table(spark, amount=[100_000, 0.0049999999999])
    subtotal_df = df.agg(money.exact_sum("amount").alias("amount"))
    assert subtotal_df.agg(money.total(money.Subtotal("amount"))).first()[0] == 100_000
    amounts = [0.2004999999999, 0.2005, -0.2005, -0.2004999999999]
    means_df = (
        table(spark, amount=amounts)
        .groupBy("amount")
        .agg(money.rounded_mean("amount", 3))
    )
    assert dict(means_df.collect()) == dict(zip(amounts, [0.2, 0.201, -0.201, -0.2]))


def test_money_aggregates_do_not_overflow_on_extreme_amounts(spark):
    extreme_df = table(spark, amount=[1e30, 0.005])
    result_df = extreme_df.agg(
        money.total("amount"), money.rounded_mean("amount", places=3)
    )
    assert result_df.first() == pytest.approx((1e30, 5e29))


def test_money_totals_with_only_null_amounts(spark):
    nulls_df = table(spark, amount=[None, 1.0]).filter("amount IS NULL")
    assert nulls_df.agg(
        money.total("amount"), money.total_or_zero("amount")
    ).first() == (None, 0.0)


def reference_split_fields(text):
    fields, position = [], 0
    while position <= len(text):
        if text.startswith('"', position):
            end = position + 1
            while end < len(text) and (text[end] != '"' or text.startswith('""', end)):
                end += 2 if text[end] == '"' else 1
            if not re.match(r'"(,|\Z)', text[end:]):
                return None
            fields.append(text[position + 1 : end].replace('""', '"'))
            position = end + 2
        else:
            fields.append(text[position:].split(",")[0])
            position += len(fields[-1]) + 1
    return fields


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a,"\\', repeat=length)
    ]
    actual = evaluate(spark, split_fields, lines)
    assert actual == {line: reference_split_fields(line) for line in lines}


def test_splits_very_long_lines_without_truncation(spark):
    long_field = 'x", ' * 200_000
    line = '1,"' + long_field.replace('"', '""') + '"' + "," * 50_000
    (fields,) = evaluate(spark, header_names, [line]).values()
    assert fields == ["1", long_field] + [""] * 50_000

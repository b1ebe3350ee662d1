"""Test column expression builders on synthetic edge-case values."""

import random

import pytest
from pyspark.sql import functions as F

from formsift.form import MAX_CHOICES, Form
from formsift.functions.items import ItemLayout, split_distinct_items
from formsift.functions.missing import NO_ANSWER_TOKENS, is_missing
from formsift.functions.numbers import (
    parse_finite_number,
    parse_positive_number,
    parse_integer,
)
from formsift.functions.sql import named, text_literal
from formsift.sources.tables import create_small_df


def cells(spark, values, data_type="string"):
    return create_small_df(spark, [[value] for value in values], f"cell {data_type}")


def values(df, column) -> list:
    return [row[0] for row in df.select(column).collect()]


def test_cleaning_treats_fewer_tokens_as_missing_than_profiling(spark):
    missing_values = [None, "", "   ", "NA", " na ", "nA"]
    placeholders = [
        "N/A",
        "NaN",
        "NULL",
        "-",
        "--",
        "None",
        "Unknown",
        "  Rather not say ",
        "0",
    ]
    answers = ["NA\t", "\xa0", "NA;x", "0.0", "n a", "Nå"]
    df = cells(spark, missing_values + placeholders + answers)
    assert values(df.filter(is_missing("cell")), "cell") == missing_values
    assert values(df.filter(~is_missing("cell", NO_ANSWER_TOKENS)), "cell") == answers
    assert values(df.filter(is_missing("cell", [])), "cell") == [None]


def test_only_finite_decimal_strings_parse_as_numbers(spark):
    valid = {" 12 ": 12.0, "+.5": 0.5, "5.": 5.0, "2e+06": 2e6, "0": 0.0, "-3": -3.0}
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "52,000",
        "5d",
        "0x10",
        "1 2",
        "7\n",
        "٣",
    ]
    df = cells(spark, [*valid, *invalid])
    assert values(df, parse_finite_number(df, "cell")) == [
        *valid.values(),
        *[None] * len(invalid),
    ]
    assert values(df, parse_positive_number(df, "cell"))[:6] == [
        12.0,
        0.5,
        5.0,
        2e6,
        None,
        None,
    ]


def test_nan_and_infinity_become_null_in_numeric_columns(spark):
    df = cells(spark, [1.5, float("nan"), float("inf"), float("-inf"), None], "double")
    assert values(df, parse_finite_number(df, "cell")) == [1.5, None, None, None, None]


def test_parse_integer_returns_null_for_decimals_and_overflow(spark):
    df = cells(spark, [" +7 ", "1.0", "2147483648", str(2**63)])
    assert values(df, parse_integer("cell", "INT")) == [7, None, None, None]
    assert values(df, parse_integer("cell")) == [7, None, 2**31, None]


def test_split_distinct_items_trims_only_spaces(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab  ;;\t", k=rng.randrange(12))) for _ in range(500)]
    expected = [
        list(dict.fromkeys(item.strip(" ") for item in text.split(";")))
        for text in texts
    ]
    assert values(cells(spark, [*texts, None]), split_distinct_items("cell")) == [
        *expected,
        None,
    ]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash", "${env:HOME}", "a.b `c`", "two\nlines"]
)
def test_special_characters_are_escaped_in_literals_and_identifiers(spark, text):
    df = spark.range(1).select(F.expr(text_literal(text)).alias(text))
    assert values(df, named(text)) == [text]
    assert values(df, is_missing(text)) == [False]


def test_bitset_operations_match_python_sets(spark):
    rng = random.Random(2)
    names = [f"item {number:03}" for number in range(130)]
    layout = ItemLayout.of(names)
    pairs = [
        (names, []),
        ([], names),
        *[[rng.sample(names, 60) for _ in "ab"] for _ in range(9)],
    ]
    texts = [(" ; ".join([*a, "write-in"]), ";".join(b) or None) for a, b in pairs]
    packed_df = create_small_df(spark, texts, "a string, b string").select(
        layout.pack("a", names).alias("a"), layout.pack("b", names).alias("b")
    )
    df = packed_df.withColumn("rest", layout.minus("a", "b"))

    assert values(df, layout.members("rest")) == [sorted({*a} - {*b}) for a, b in pairs]
    assert values(df, layout.size("a")) == [len(a) for a, _ in pairs]
    assert values(df, layout.holds("a", F.lit(63))) == [
        names[63] in a for a, _ in pairs
    ]
    indicators = [[int(name in a) for name in names] for a, _ in pairs]
    assert values(df, layout.indicators("a")) == indicators
    assert layout.unpacker()(df.toArrow()["a"].combine_chunks()).tolist() == indicators
    assert values(df, layout.counts_agg("a")) == [list(map(sum, zip(*indicators)))]


def test_single_choice_answers_are_not_split(spark):
    names = [f"{number:02}" for number in range(70)]
    layout = ItemLayout.of(names)
    df = cells(spark, [" 63 ", "69", "01;02", None]).select(
        layout.pack_whole("cell", names)
    )
    assert values(df.toDF("set"), layout.members("set")) == [["63"], ["69"], [], []]


def test_form_exceeding_max_choices_raises(spark):
    choices_df = spark.range(MAX_CHOICES + 1).selectExpr(
        "'q' AS column_name", "int(id) AS choice_no", "string(id) AS choice"
    )
    with pytest.raises(ValueError, match="at most"):
        Form.from_table(choices_df)

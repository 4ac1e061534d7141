from math import inf, nan

import pytest
from pyspark.sql import functions as F

from screenforge.functions import delimited, statistics
from screenforge.functions.values import (
    copy_number_call,
    discretize,
    is_finite,
    sample_label,
)
from screenforge.operators.bounded import create_small_df


def evaluate_expression(spark, expression, values, value_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"x {value_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_copy_number_bins_include_their_upper_edge(spark):
    calls = {
        -0.1: None,
        0.0: -2,
        0.5210507: -2,
        0.5210508: -1,
        0.7311832: -1,
        1.0: 0,
        1.214125: 0,
    }
    calls |= {1.422233: 1, 2.0: 2, 2.1: None, nan: None, inf: None, None: None}
    assert evaluate_expression(
        spark, copy_number_call(F.col("x")), calls, "double"
    ) == list(calls.values())


@pytest.mark.parametrize("edges", [(0, 1), (0, 2, 1), (0, 1, 1)])
def test_discretize_rejects_invalid_bin_edges(spark, edges):
    with pytest.raises(ValueError):
        discretize(F.col("x"), edges, (1, 2))


def test_sample_label_formats_float_id_as_integer(spark):
    assert evaluate_expression(spark, sample_label("x"), [12.0], "double") == [
        "SAMPLE_ID_12"
    ]


def test_is_finite_handles_nan_infinity_and_null(spark):
    values = [0.0, -1e308, nan, inf, -inf, None]
    assert evaluate_expression(spark, is_finite("x"), values, "double") == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_parse_integer_truncates_without_precision_loss(spark):
    cases = {
        "12.0": 12,
        "-24.9": -24,
        "-0.5": 0,
        "007": 7,
        "1.29e1": 12,
        "5E+3": 5000,
        "1e-400": 0,
    }
    cases |= {
        "9007199254740993.5": 2**53 + 1,
        "9.007199254740993e15": 2**53 + 1,
        "0e999999999999": 0,
    }
    cases |= {"9223372036854775807.9": 2**63 - 1, "-9223372036854775808": -(2**63)}
    assert evaluate_expression(spark, delimited.parse_integer("x"), cases) == list(
        cases.values()
    )


@pytest.mark.parametrize("parse", [delimited.parse_integer, delimited.parse_double])
def test_numeric_parsers_return_null_for_invalid_input(spark, parse):
    invalid = [
        "",
        "72h",
        "+1",
        ".5",
        "1.",
        " 1",
        "1\n",
        "1e",
        "0x1F",
        "1d",
        "Infinity",
        "٣",
        "0,53",
        "1e999",
    ]
    assert evaluate_expression(spark, parse("x"), invalid) == [None] * len(invalid)


def test_parse_integer_returns_null_on_int64_overflow(spark):
    assert evaluate_expression(
        spark, delimited.parse_integer("x"), ["9223372036854775808", "1e19"]
    ) == [None, None]


def test_fields_are_split_and_unquoted(spark):
    long_text = 'a,"' * 200_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'in"side, "spaced" ,C\\C': ['in"side', ' "spaced" ', "C\\C"],
        '1,"' + long_text.replace('"', '""') + '"': ["1", long_text],
    }
    fields = F.transform(delimited.split_fields(F.col("x"), ","), delimited.unquote)
    assert evaluate_expression(spark, fields, cases) == list(cases.values())
    assert not any(
        evaluate_expression(spark, delimited.has_broken_quotes(F.col("x"), ","), cases)
    )


def test_malformed_quotes_are_detected(spark):
    lines = ['"open', 'a,"b"c', '"a""', '"', '"a" ,b']
    assert all(
        evaluate_expression(spark, delimited.has_broken_quotes(F.col("x"), ","), lines)
    )


def test_text_is_quoted_only_where_needed(spark):
    cases = {
        " a,b\\ ": " a,b\\ ",
        "#1": "#1",
        "a\tb": '"a\tb"',
        'a"b': '"a""b"',
        "a\nb": '"a\nb"',
    }
    assert evaluate_expression(spark, delimited.quote(F.col("x")), cases) == list(
        cases.values()
    )


def test_constant_column_has_null_correlation_and_zero_variance(spark):
    df = spark.range(1000, numPartitions=7).selectExpr("0.1D AS flat", "id / 3 AS x")
    stats_df = df.agg(
        statistics.pearson("flat", "x"),
        statistics.slope("x", on="flat"),
        statistics.slope("flat", on="x"),
        statistics.sample_variance("flat"),
    )
    assert tuple(stats_df.first()) == (None, None, 0.0, 0.0)

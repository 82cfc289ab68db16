import json
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, rows
from tradelake.functions import amounts, numbers, payloads, periods, text, urls


def apply_column_function(spark, function, inputs, data_type="string"):
    """Apply a column function to each input and return a dict mapping input to result."""
    input_df = make_df(spark, f"value {data_type}", *((value,) for value in inputs))
    return dict(input_df.select("value", function(F.col("value"))).collect())


def test_parse_brazilian_number(spark):
    expected = {
        "1.450.320,55": 1450320.55,
        "1234.56": 123456.0,
        "\xa0-1,5\t": -1.5,
        "+,5": 0.5,
        "7,": 7.0,
        "1,5e3": 1500.0,
    }
    invalid_inputs = [
        None,
        "",
        "-",
        ".",
        "1,2,3",
        "1 000",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "e5",
        "1-",
        "1_0",
        "١٢",
        ". 5",
    ]
    assert apply_column_function(
        spark, numbers.parse_brazilian_number, [*expected, *invalid_inputs]
    ) == expected | dict.fromkeys(invalid_inputs)


def test_zero_tokens_are_trimmed_and_case_sensitive(spark):
    expected = {" - ": 0.0, " ": 0.0, "None": 0.0, "none": None, "--": None, "3": 3.0}
    assert (
        apply_column_function(
            spark,
            lambda value: numbers.parse_brazilian_number(value, ("", "-", "None")),
            expected,
        )
        == expected
    )


def test_parse_decimal_point_number(spark):
    expected = {
        " 5.12 ": 5.12,
        "5": 5.0,
        "5,12": None,
        "": None,
        "NaN": None,
        "quatro reais": None,
    }
    assert (
        apply_column_function(spark, numbers.parse_decimal_point_number, expected)
        == expected
    )


def test_rounding_matches_numpy(spark):
    thousandths = spark.range(-20_000, 20_000).select(
        (F.col("id") / 1000).alias("value")
    )
    result = thousandths.select(
        "value", amounts.round_scaled("value", 2).alias("rounded")
    ).toPandas()
    assert (result.rounded == np.round(result.value, 2)).all()


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    cents = [rng.randrange(-(10**11), 10**11) for _ in range(5000)]
    input_df = make_df(
        spark, "amount double", *((amount / 100,) for amount in cents)
    ).repartition(partitions)
    total = float(Decimal(sum(cents)) / 100)
    assert rows(
        input_df.agg(
            amounts.exact_sum("amount"), F.expr(amounts.exact_sum_sql("amount"))
        )
    ) == [(total, total)]


def test_sum_to_cents_accumulates_fractional_cents_and_preserves_nulls(spark):
    input_df = make_df(
        spark, "key int, amount double", *[(1, 0.004)] * 1000, (2, None), (3, 1e200)
    )
    totals = input_df.groupBy("key").agg(amounts.sum_to_cents("amount"))
    assert rows(totals) == [(1, 4.0), (2, None), (3, pytest.approx(1e200))]


def test_differences_and_ratios_handle_nulls_and_zero(spark):
    pairs = make_df(
        spark,
        "a double, b double",
        (None, None),
        (None, -4.0),
        (0.3, 0.1),
        (2.0, None),
        (3.0, 0.0),
    )
    a, b = F.col("a"), F.col("b")
    result = pairs.select(
        a,
        b,
        amounts.net(a, b),
        amounts.relative_change(a, b),
        amounts.safe_divide(a, b, 0.0),
    )
    assert [row[2:] for row in rows(result)] == [
        (None, None, 0.0),
        (4.0, 1.0, None),
        (0.2, pytest.approx(2.0), pytest.approx(3.0)),
        (2.0, None, 0.0),
        (3.0, None, 0.0),
    ]


@pytest.mark.parametrize(
    ("run_date", "first_day", "last_day"),
    [
        (date(2026, 6, 15), "04-01-2026", "04-30-2026"),
        (date(2026, 6, 16), "05-01-2026", "05-31-2026"),
        (date(2027, 1, 10), "11-01-2026", "11-30-2026"),
        (date(2027, 1, 20), "12-01-2026", "12-31-2026"),
        (date(2028, 3, 31), "02-01-2028", "02-29-2028"),
    ],
)
def test_request_window_accounts_for_publication_lag(
    spark, run_date, first_day, last_day
):
    window = periods.request_window(periods.target_period(F.lit(run_date)))
    assert rows(spark.range(1), window["request_from"], window["request_to"]) == [
        (first_day, last_day)
    ]


def test_target_period_matches_target_month(spark):
    days = [date(2023, 12, 1) + timedelta(offset) for offset in range(500)]
    assert apply_column_function(spark, periods.target_period, days, "date") == {
        day: periods.target_month(day) for day in days
    }


def test_month_range():
    assert periods.month_range(date(2024, 12, 31), date(2025, 1, 2)) == [
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]
    assert periods.month_range(date.max, date.min) == []


def test_period_from_file_name(spark):
    expected = {
        "a_2025_mai.xlsx": date(2025, 5, 1),
        "a_2024_xyz_2023_dez_id_1.pdf": date(2023, 12, 1),
    }
    expected |= dict.fromkeys(["a_2025_MAI.xlsx", "a_2025_maio.xlsx", "", None])
    assert (
        apply_column_function(spark, periods.period_from_file_name, expected)
        == expected
    )


def test_crop_year_and_month_change_label(spark):
    june = date(2026, 6, 1)
    july = date(2026, 7, 1)
    january = date(2000, 1, 1)
    assert apply_column_function(spark, periods.crop_year, [june, july], "date") == {
        june: 2025,
        july: 2026,
    }
    assert apply_column_function(
        spark, periods.month_change_label, [january], "date"
    ) == {january: "Dez/99 → Jan/00"}


def test_text_helpers(spark):
    assert list(
        apply_column_function(spark, text.squeeze, ["\xa0Soja em\n Grãos\t"]).values()
    ) == ["Soja em Grãos"]
    uppercase_cases = {"GRANEL SÓLIDO": True, "Ç 1": True, "ÓLEOé": False, "123": False}
    assert (
        apply_column_function(spark, text.is_uppercase, uppercase_cases)
        == uppercase_cases
    )
    labels = {0.125: "MT\n13%", -0.125: "MT\n-13%", -0.001: "MT\n0%", None: "MT\n0%"}
    assert (
        apply_column_function(
            spark,
            lambda share: text.percent_label(F.lit("MT"), share),
            labels,
            "double",
        )
        == labels
    )


def test_url_helpers(spark):
    links = {
        "//cdn.example/a": "https://cdn.example/a",
        "/a": "http://site.example:81/a",
        "a/b": "a/b",
    }
    assert (
        apply_column_function(
            spark,
            lambda link: urls.to_absolute_url(
                link, F.lit("http://site.example:81?x=/y")
            ),
            links,
        )
        == links
    )
    ids = {
        "/a b?uid=1&id=&id=7&id=8#id=9": "7",
        "/a?id=": "unknown",
        "/a#?id=1": "unknown",
    }
    assert apply_column_function(spark, urls.extract_document_id, ids) == ids


def test_only_unquoted_nan_becomes_null(spark):
    original = {
        "NaN": ['a \\" NaN', float("nan"), "NaN\\"],
        "long": ["x" * 100_000, *[float("nan")] * 50_000],
    }
    (body,) = apply_column_function(
        spark, payloads.nan_to_null, [json.dumps(original)]
    ).values()
    assert json.loads(body) == json.loads(
        json.dumps(original), parse_constant=lambda _: None
    )

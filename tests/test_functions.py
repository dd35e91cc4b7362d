import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import add_known, percent, ratio, rounded_ratio
from seepmeter.functions.dates import (
    calendar_months_between,
    month_number,
    month_number_label,
)
from seepmeter.functions.hashing import weighted_choice
from seepmeter.schemas import MONEY
from tests.support import collect_rows

amounts = st.one_of(st.integers(-40, 40), st.integers(-(10**14), 10**14)).map(
    lambda cents: Decimal(cents).scaleb(-2)
)


def evaluate(spark, *columns):
    return collect_rows(spark.range(1).select(*columns))[0]


def divide_half_away_from_zero(numerator, denominator, places):
    if denominator == 0:
        return None
    exact = Fraction(numerator) / Fraction(denominator) * 10**places
    return math.copysign(math.floor(abs(exact) + Fraction(1, 2)), exact) / 10**places


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.tuples(amounts, amounts), min_size=50, max_size=80), st.integers(0, 2)
)
def test_rounded_ratio_matches_exact_fractions(spark, pairs, places):
    operands_df = spark.createDataFrame(pairs, "a decimal(28,2), b decimal(28,2)")
    for a, b, rounded in operands_df.withColumn(
        "rounded", rounded_ratio("a", "b", places)
    ).collect():
        assert rounded == divide_half_away_from_zero(a, b, places)


def test_percent_rounds_exact_ties_away_from_zero(spark):
    ties = [percent(lit(numerator), lit(4000)) for numerator in (2287, 1713, 23, -23)]
    assert evaluate(spark, *ties) == (57.18, 42.83, 0.58, -0.58)


def test_percent_distinguishes_ties_from_near_ties_for_large_counts(spark):
    total = lit(4 * 10**12)
    counts = (2287 * 10**9, 2287 * 10**9 - 1)
    assert evaluate(spark, *(percent(lit(count), total) for count in counts)) == (
        57.18,
        57.17,
    )


def test_division_by_zero_is_null(spark):
    assert evaluate(spark, ratio(lit(1), lit(0)), percent(lit(1), lit(0))) == (
        None,
        None,
    )


def test_add_known_returns_null_only_if_all_inputs_are_null(spark):
    null_int = lit(None).cast("int")
    sums = add_known(lit(2), null_int, lit(3)), add_known(null_int, null_int)
    assert evaluate(spark, *sums) == (5, None)


@pytest.mark.parametrize(
    ("fraction", "band"),
    [
        ("0", billing.NO_DISCOUNT),
        ("-0.03", billing.LOW_DISCOUNT),
        ("0.15", billing.LOW_DISCOUNT),
        ("0.1501", billing.MEDIUM_DISCOUNT),
        ("0.30", billing.MEDIUM_DISCOUNT),
        ("0.3001", billing.HIGH_DISCOUNT),
        (None, billing.HIGH_DISCOUNT),
    ],
)
def test_discount_band_upper_bounds_are_inclusive(spark, fraction, band):
    assert evaluate(
        spark, billing.discount_band(lit(fraction).cast("decimal(5,4)"))
    ) == (band,)


def test_discounts_round_half_cents_away_from_zero(spark):
    rate = lit(Decimal("0.05"))
    discounts = [
        billing.discount_amount(lit(Decimal(gross)), rate)
        for gross in ("12.50", "-12.50")
    ]
    assert evaluate(spark, *discounts) == (0.63, -0.63)


def test_discount_amount_can_exceed_money_type_range(spark):
    gross = lit("9000000000000000").cast(MONEY)
    assert evaluate(spark, billing.discount_amount(gross, lit(Decimal("1.5")))) == (
        1.35e16,
    )


def test_calendar_months_between_counts_boundaries_and_ignores_days(spark):
    jan_1, jan_31, feb_1 = (lit(date(2024, m, d)) for m, d in ((1, 1), (1, 31), (2, 1)))
    spans = [(jan_31, feb_1), (jan_1, jan_31), (feb_1, jan_31)]
    assert evaluate(spark, *(calendar_months_between(*span) for span in spans)) == (
        1,
        0,
        -1,
    )


def test_month_number_converts_to_label_before_and_after_epoch(spark):
    days = (date(1969, 12, 31), date(2024, 2, 29))
    labels = [month_number_label(month_number(lit(day))) for day in days]
    assert evaluate(spark, *labels) == ("1969-12", "2024-02")


def test_weighted_choice_never_samples_zero_weight_labels(spark):
    sampled_df = spark.range(5000).select(
        weighted_choice({"a": 0, "b": 3, "c": 0, "d": 1}, 1, "id")
    )
    assert set(collect_rows(sampled_df.distinct())) == {("b",), ("d",)}


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_weighted_choice_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        weighted_choice(weights, 1, "id")

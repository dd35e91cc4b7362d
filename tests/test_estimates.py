"""Tests that compare approximate queries with exact results from DuckDB."""

import pytest

from seepmeter.operators.estimates import QUANTILES
from seepmeter.queries import QUERIES
from tests.support import assert_same_rows, connect_duckdb


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_dir, like_a_cluster) -> str:
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def test_approx_paying_customers_are_within_five_percent(spark, folder):
    exact_result = connect_duckdb(folder).sql("""
        SELECT region, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(payment_date, '%Y-%m'), strftime(payment_date, '%Y'),
                                'all']) AS period
              FROM fact_payments LEFT JOIN dim_customers USING (customer_id)
              WHERE status = 'Success' AND payment_date IS NOT NULL)
        GROUP BY 1, 2
        """)
    expected = {row[:2]: row[2:] for row in exact_result.fetchall()}
    estimates = QUERIES["approx_paying_customers"](spark, folder).collect()
    assert len(estimates) == len(expected)
    for region, period, payment_count, estimate in estimates:
        exact_payment_count, exact_customer_count = expected[region, period]
        assert payment_count == exact_payment_count
        assert estimate == pytest.approx(exact_customer_count, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact_result = connect_duckdb(folder).sql("""
        SELECT segment, list(value)
        FROM (SELECT customer_id, sum(net_amount)::DOUBLE AS value
              FROM (SELECT DISTINCT * FROM fact_payments)
              WHERE status = 'Success' AND net_amount IS NOT NULL
              GROUP BY 1)
        LEFT JOIN dim_customers USING (customer_id)
        GROUP BY 1
        """)
    values_by_segment = dict(exact_result.fetchall())
    estimates = QUERIES["approx_customer_value_quantiles"](spark, folder).collect()
    assert len(estimates) == len(values_by_segment)
    for row in estimates:
        values = values_by_segment[row.segment]
        assert row.customers == len(values)
        for name, prob in QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (prob + 0.002) * len(values) + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (prob - 0.002) * len(values) - 1
            )


def test_heavy_hitters_are_all_found_and_counted_exactly(spark, folder):
    exact_result = connect_duckdb(folder).sql("""
        SELECT customer_id, count(*) AS failures, sum(count(*)) OVER () AS total
        FROM fact_payments
        WHERE status = 'Failed'
        GROUP BY 1
        QUALIFY 200 * failures >= total
        """)
    actual = QUERIES["approx_failure_heavy_hitters"](spark, folder).collect()
    assert actual
    assert_same_rows(actual, exact_result.fetchall())

"""Tests for source mixing against hand-computed rates and a reference Poisson inverse CDF."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import length, lit, xxhash64

from seepmeter.llm.mixing import mix_sources, compute_repetition_rates
from seepmeter.llm.spreading import unit_hash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_rows

SOURCE_SIZES = {"web": 3000, "books": 800, None: 198, "laws": 2}


@pytest.fixture(scope="module")
def docs(spark):
    sources = (source for source, size in SOURCE_SIZES.items() for _ in range(size))
    return make_documents_df(
        spark, [(n, "text", None, source) for n, source in enumerate(sources)]
    )


def poisson_quantile(rate: float, probability: float) -> int:
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_repetition_rate_is_target_size_divided_by_current_size(docs):
    rates_df = compute_repetition_rates(
        docs, {"web": 3, "books": 4, "laws": 0, "absent": 9}, epochs=2
    )
    assert_same_rows(
        rates_df.collect(),
        [("web", 3000, 3 / 8, 1), ("books", 800, 1 / 2, 5), ("laws", 2, 0, 0)]
        + [(None, 198, 1 / 8, 1000 / 198)],
    )


def test_sources_can_be_weighted_by_document_size(spark):
    docs = make_documents_df(
        spark, [(1, "abc", None, "a"), (2, "a", None, "b"), (3, None, None, "c")]
    )
    rates_df = compute_repetition_rates(docs, size=length("text"))
    assert_same_rows(
        collect_rows(rates_df, "source", "rate"), [("a", 2 / 3), ("b", 2), ("c", 0)]
    )


def test_copy_counts_match_poisson_inverse_cdf_even_at_high_rates(docs):
    mixed_rows = mix_sources(docs, compute_repetition_rates(docs), seed=5).collect()
    uniform_samples_df = docs.select(
        "doc_id", "source", unit_hash(xxhash64(lit(5), "doc_id", "text"))
    )
    expected = [
        (doc_id, copy_no)
        for doc_id, source, uniform_sample in uniform_samples_df.collect()
        for copy_no in range(
            poisson_quantile(1000 / SOURCE_SIZES[source], uniform_sample)
        )
    ]
    assert sorted((row.doc_id, row.copy_no) for row in mixed_rows) == expected
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == pytest.approx(dict.fromkeys(SOURCE_SIZES, 1000), abs=120)


def test_sort_order_is_global_and_depends_only_on_seed(docs, configure, like_a_cluster):
    def collect_mixed_rows(df, seed):
        return collect_rows(
            mix_sources(df, compute_repetition_rates(df), seed), "shuffle_key", "source"
        )

    baseline = collect_mixed_rows(docs, 1)
    assert [key for key, _ in baseline] == sorted(key for key, _ in baseline)
    assert {source for _, source in baseline[:40]} == set(SOURCE_SIZES)
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        collect_mixed_rows(docs.repartition(5), 1)
        == baseline
        != collect_mixed_rows(docs, 2)
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    docs = make_documents_df(spark, [(n, "text", None, str(n % 2)) for n in range(10)])
    plan = physical_plan(mix_sources(docs, compute_repetition_rates(docs)))
    assert plan.count(" Exchange ") == 1 and "Python" not in plan


def test_preserves_edge_case_rows_and_input_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "one")]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "copy_no", lit("clash")
    )
    mixed_df = mix_sources(docs, compute_repetition_rates(docs, epochs=20))
    assert mixed_df.columns == [*docs.columns, "shuffle_key"]
    copy_counts = Counter(collect_rows(mixed_df, "doc_id", "text"))
    assert copy_counts.keys() == set(rows) and copy_counts[4, "one"] % 2 == 0


def test_handles_empty_input_and_rejects_negative_weights(spark):
    docs = make_documents_df(spark, [])
    assert mix_sources(docs, compute_repetition_rates(docs)).collect() == []
    with pytest.raises(ValueError, match="negative"):
        compute_repetition_rates(docs, {"web": -1})

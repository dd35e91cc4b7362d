"""Mix sources to target weights by Poisson resampling, using only DataFrame functions.

A source's repetition rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean, which both downsamples large sources and
upsamples small ones. Sampling is hash-based, so task retries are deterministic. Documents are never
grouped by source: they are shuffled only to put the copies in random order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from seepmeter.llm.spreading import get_shuffle_partitions, spread, unit_hash
from seepmeter.plans.skew import SizeAwareLookup

COPIES_PER_ROW = 256
# Truncate the distribution this many standard deviations from the mean. Probabilities beyond that
# are below the resolution of the uniform hash.
TAIL_DEVIATIONS = 10


def compute_repetition_rates(
    docs_df: DataFrame,
    weights: Mapping[str, float] | None = None,
    other_weight: float = 1.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute ``size``, ``target_share`` and repetition ``rate`` per ``source``, including null.

    Sources missing from ``weights`` default to ``other_weight``, and the weights of the sources in
    the input are normalised to sum to 1. The mixture is ``epochs`` times the size of the input.
    Each document counts as 1, or as ``size`` if given (e.g. a token count); null and negative sizes
    count as 0. A source with a total size of 0 cannot contribute to the mixture and gets rate 0.
    """
    weights = dict(weights or {})
    if not all(
        0 <= value < math.inf for value in (*weights.values(), other_weight, epochs)
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    weight_map = create_map(
        *(lit(x) for name, w in weights.items() for x in (name, float(w)))
    )
    weight = try_element_at(
        weight_map.cast("map<string,double>"), col("source").cast("string")
    )
    doc_size = greatest(lit(1) if size is None else size, lit(0))
    sources_df = docs_df.groupBy("source").agg(
        F.sum(doc_size).cast("double").alias("size")
    )
    sources_df = sources_df.withColumn(
        "weight", when(col("size") > 0, coalesce(weight, lit(float(other_weight))))
    )
    totals_df = sources_df.agg(
        struct(F.sum("size").alias("size"), F.sum("weight").alias("weight"))
    )
    sources_df = sources_df.withColumn("total", totals_df.scalar())
    share = coalesce(try_divide("weight", "total.weight"), lit(0.0))
    rate = coalesce(try_divide(share * epochs * col("total.size"), "size"), lit(0.0))
    return sources_df.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs_df: DataFrame, rates_df: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at the ``rate`` of their ``source`` and return them in random order.

    Adds a zero-based ``copy_no`` and a ``shuffle_key`` from 0 to 1, by which the result is globally
    sorted. These replace existing columns of the same names, and all other columns pass through.
    The result is deterministic for the same input rows and seed.

    A null source is treated as a separate source, and sources without a rate are dropped. Null and
    empty texts are sampled normally. Sampling is seeded by doc_id and text, so rows that duplicate
    both get the same copy count. Empty input produces empty output.
    """
    source_key = coalesce(concat(lit("="), "source"), lit("")).alias("source_key")
    cdf_lookup = SizeAwareLookup(
        _build_poisson_tables(rates_df.select(source_key, "rate")), ["source_key"]
    )
    doc_hash = xxhash64(lit(seed), "doc_id", "text").alias("identity")
    joined_df = cdf_lookup.join(
        docs_df.select(source_key, doc_hash, struct("*").alias("row"))
    )
    uniform_draw = unit_hash("identity")
    copy_count = col("fewest") + F.size(
        F.filter("cumulative", lambda prob: prob <= uniform_draw)
    )
    copy_counts_df = joined_df.select("row", "identity", copy_count.alias("copies"))

    max_copies = (
        cdf_lookup.rows.select(F.max(col("fewest") + F.size("cumulative"))).first()[0]
        or 0
    )
    copies_df = _replicate_rows(copy_counts_df, max_copies).withColumn(
        "shuffle_key", unit_hash("identity", "copy_no")
    )
    # Keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    num_partitions = get_shuffle_partitions(docs_df)
    partitioned_df = copies_df.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    added_cols = ["copy_no", "shuffle_key"]
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs_df.drop(*added_cols).columns
    ]
    return partitioned_df.sortWithinPartitions("shuffle_key").select(
        *passthrough_cols, *added_cols
    )


def _build_poisson_tables(rates_df: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF as a ``cumulative`` array starting at count ``fewest``.

    Probabilities are accumulated from the log ratios of consecutive terms and normalised at the
    end, to avoid underflow at high rates.
    """
    rate, count = col("rate"), col("count")
    half_width = TAIL_DEVIATIONS * (sqrt(rate) + 1)
    counts_df = (
        rates_df.where(rate > 0)
        .withColumn("fewest", greatest(floor(rate - half_width), lit(0)))
        .withColumn("count", explode(sequence("fewest", ceil(rate + half_width))))
    )
    source_window = Window.partitionBy("source_key")
    running_window = source_window.orderBy("count")
    log_ratio = when(count > col("fewest"), log(rate / count)).otherwise(0.0)
    mass_df = counts_df.withColumn("mass", exp(F.sum(log_ratio).over(running_window)))
    cdf_df = mass_df.withColumn(
        "share", F.sum("mass").over(running_window) / F.sum("mass").over(source_window)
    )
    cumulative = sort_array(collect_list("share")).alias("cumulative")
    return cdf_df.groupBy("source_key", "fewest").agg(cumulative)


def _replicate_rows(copy_counts_df: DataFrame, max_copies: int) -> DataFrame:
    """Explode to one row per copy, splitting high-count documents across tasks to avoid skew."""

    def explode_copies(df: DataFrame, first: Column) -> DataFrame:
        last = least(first + COPIES_PER_ROW, "copies") - 1
        copy_numbers = when(last >= first, sequence(first, last))
        return df.select("row", "identity", explode(copy_numbers).alias("copy_no"))

    zero = lit(0).cast("long")
    step = lit(COPIES_PER_ROW)
    if max_copies <= COPIES_PER_ROW:
        return explode_copies(copy_counts_df, zero)
    overflow_df = copy_counts_df.where(col("copies") > step).withColumn(
        "first", explode(sequence(step, col("copies") - 1, step))
    )
    return explode_copies(copy_counts_df, zero).union(
        explode_copies(spread(overflow_df, "identity", "first"), col("first"))
    )

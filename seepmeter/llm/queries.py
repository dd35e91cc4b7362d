"""Corpus queries over a directory of tables, each callable as ``query(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html) as
Parquet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from seepmeter.llm import (
    bpe,
    extraction,
    language,
    licences,
    mixing,
    multi_index,
    pivot_index,
    quality,
    simhash,
    token_counts,
)
from seepmeter.llm.vocabulary import Vocabulary
from seepmeter.plans.staging import new_staging_path
from seepmeter.sources.tables import table_path

TRAINING_TOKENIZER = "byte_bpe_multi_50k.tiktoken"
COUNTED_TOKENIZERS = ("byte_bpe_50k.tiktoken", TRAINING_TOKENIZER)

JUNK, TOXIC, CLEAN = 0, 1, 2
QUERY_SAMPLE_INTERVAL = 50
FOLDS, HELD_OUT_FOLD = 4, 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map quality and toxicity flags to an ordinal grade: junk, well-formed but toxic, or clean.

    The grade is null when the flags do not determine it.
    """
    well_formed_grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, well_formed_grade)
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality model on the labelled documents in ``data_dir``."""
    ratings = labels_to_ratings(read(spark, data_dir, "labels"))
    return quality.fit_quality_model(read(spark, data_dir, "documents"), ratings)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean and ``kept`` flag."""
    docs = read(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, train_quality_model(spark, data_dir), min_grade=CLEAN
    )
    return scored.select("doc_id", "expected_grade", "tail_probability", "kept")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of the four folds from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    docs = read(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = language.fit_language_model(docs.where(~col("held_out")))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def balanced_mixture(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Return the documents in training order, mixed by source weight (1 by default)."""
    docs = read(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.compute_repetition_rates(docs, weights))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every 50th embedding."""
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return multi_index.nearest_neighbours(vectors, queries, k=5)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links to near duplicates with the same label, and its group."""
    return pivot_index.find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with its length in characters."""
    pages = extraction.extract_main_text(read(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Commit the documents' token counts to the ledger at ``output_dir`` and return its totals.

    ``batch_id`` defaults to a hash of the input file paths, so the same files are counted once.
    """
    vocabularies = [Vocabulary.load(name, tokenizer_dir) for name in COUNTED_TOKENIZERS]
    docs = read(spark, data_dir, "documents")
    ledger = token_counts.TokenLedger(
        spark, output_dir or new_staging_path(spark, "token-ledger")
    )
    input_paths = "\n".join(sorted(docs.inputFiles()))
    batch_id = batch_id or hashlib.sha256(input_paths.encode()).hexdigest()
    ledger.commit(
        batch_id,
        token_counts.insert_deltas(token_counts.count_tokens(docs, vocabularies)),
    )
    return ledger.totals()


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    vocabulary = Vocabulary.load(TRAINING_TOKENIZER, tokenizer_dir)
    encoded = bpe.round_trip(read(spark, data_dir, "documents"), vocabulary)
    return encoded.select("doc_id", *digest_columns())


def digest_columns() -> list[Column]:
    """Return the token count and checksum columns for an encode/decode round trip."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of restrictive phrases."""
    findings = licences.scan_licences(read(spark, data_dir, "documents")).drop(
        "matches"
    )
    return findings.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


QUERIES = (
    page_texts,
    quality_grades,
    predicted_languages,
    licence_findings,
    simhash_groups,
    embedding_groups,
    nearest_neighbours,
    balanced_mixture,
    token_totals,
    token_digests,
)

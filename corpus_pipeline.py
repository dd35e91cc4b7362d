"""Corpus preprocessing pipeline, from raw documents to token ids in training order.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. Each result is materialized before the next stage starts, so losing an executor never
recomputes an earlier stage. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from seepmeter.llm import bpe, language, mixing, quality, queries, simhash
from seepmeter.llm.vocabulary import Vocabulary
from seepmeter.plans.staging import stage

MIN_LANGUAGE_SCORE = 0.25


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Null and blank texts are also dropped; without training labels, only those are dropped.
    Duplicate rows are either all kept or all dropped.
    """
    model = queries.train_quality_model(spark, sf_dir)
    scored = quality.score_quality(_pack_rows(docs), model, min_grade=queries.CLEAN)
    return scored.where("kept").select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the ``lang`` labels.

    Texts that are null or contain no letters are also dropped; if no document is labelled, only
    those are dropped. The filter ignores a document's own label, null or not, and preserves it.
    """
    model = language.fit_language_model(docs)
    if not model.automata:
        return docs.where(col("text").rlike(r"\p{L}"))
    identified = language.identify_languages(_pack_rows(docs), model)
    return identified.where(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash group: the smallest doc_id, even if it is duplicated."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to give every source, including null, equal weight. Copies keep their doc_id."""
    packed = _pack_rows(docs, "doc_id", "source")
    return mixing.mix_sources(packed, mixing.compute_repetition_rates(docs)).select(
        "row.*"
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids in input order, with checksums of the ids and the decoded text.

    Duplicate documents remain separate rows, and a null text has no token ids.
    """
    vocabulary = Vocabulary.load(queries.TRAINING_TOKENIZER)
    encoded = bpe.round_trip(
        docs, vocabulary, carry=("lang", "source"), keep_order=True
    )
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", *queries.digest_columns()
    )


STAGES = [
    ("quality_classifier", keep_clean),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def _pack_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the text plus the full row as a struct, so operators cannot overwrite its columns."""
    return docs.select(*extra_columns, "text", struct("*").alias("row"))

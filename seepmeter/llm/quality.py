"""Document quality classifier: ordinal regression of graded ratings on hashed text features.

Each text has term features (hashes of its words and their stems) and style features (character
class bigram frequencies and repetition rates). Spark selects the terms associated with the grades,
the model is fitted on a bounded sample, and every document is scored without a shuffle.
"""

from __future__ import annotations

import math
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    greatest,
    inline,
    lit,
    when,
)

from seepmeter.functions.arithmetic import or_zero, sum_if
from seepmeter.llm.batches import map_text_batches, unpack_lists
from seepmeter.llm.ordinal import fit_cumulative_link
from seepmeter.llm.spreading import bounded_sample
from seepmeter.plans.staging import stage

TRAINING_ROWS = 10_000
MAX_TERMS = 512
RIDGE = 0.05

STEM_BYTES = (4, 5, 6, 7, 8)
# A term's strength saturates at 1 if it occurs at least twice and at least once per this many words.
WORDS_PER_OCCURRENCE = 100

# Unlisted characters, such as lowercase letters and non-ASCII, form one additional class.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Style features are proportions. Scale them so their variance is comparable to term strengths.
_STYLE_SCALE = 8
_FEATURES_TYPE = pa.struct(
    {
        "terms": pa.list_(pa.int64()),
        "strengths": pa.list_(pa.float32()),
        "style": pa.list_(pa.float64()),
    }
)


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text's sorted distinct terms, their strengths (capped at 1) and style features."""
    words = text.lower().translate(_PUNCTUATION_TO_SPACE).split()
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    # The first eight bytes of a word fit in an int64, so a stem serves as its own hash.
    prefixes = np.array(words, "S8").view("<i8")
    stems = (
        prefixes[prefixes >> 8 * (size - 1) != 0] << 8 * (8 - size)
        for size in STEM_BYTES
    )
    terms, counts = np.unique(np.concatenate((hashes, *stems)), return_counts=True)
    strengths = np.minimum(counts / max(len(words) / WORDS_PER_OCCURRENCE, 2), 1)

    word_bigrams = np.sort((hashes[:-1] << 31) ^ hashes[1:])
    repetition_rates = [
        np.count_nonzero(values[1:] == values[:-1]) / max(len(words), 1)
        for values in (hashes, word_bigrams)
    ]
    classes = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8)
    class_bigram_counts = np.bincount(
        classes[:-1] * _NUM_CHARACTER_CLASSES + classes[1:],
        minlength=_NUM_CHARACTER_CLASSES**2,
    )
    style = np.concatenate(
        (np.sqrt(class_bigram_counts / max(len(text), 1)), repetition_rates)
    )
    return terms, strengths.astype(np.float32), _STYLE_SCALE * style


@dataclass(frozen=True)
class QualityModel:
    """The observed ``grades`` in ascending order, the thresholds between them and shared weights."""

    grades: tuple[float, ...] = ()
    thresholds: tuple[float, ...] = ()
    terms: tuple[int, ...] = ()
    term_weights: tuple[float, ...] = ()
    style_weights: tuple[float, ...] = (0.0,) * (_NUM_CHARACTER_CLASSES**2 + 2)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    training_rows: int = TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    ridge: float = RIDGE,
) -> QualityModel:
    """Fit the model on at most ``training_rows`` rated documents and ``max_terms`` terms.

    ``ratings`` has doc_id and a numeric ``grade`` with few distinct values, where higher is better.
    Null ids, null grades and blank texts are excluded from training. Duplicate doc_ids are
    deduplicated by keeping the lowest grade and the smallest text. With fewer than two distinct
    grades, the model gives every text the same score.
    """
    texts = docs.select("doc_id", "text")
    grades = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("double").alias("grade"))
        .dropna()
    )
    rated_docs = stage(
        grades.join(texts.select("doc_id").distinct(), "doc_id"), "ratings"
    )
    sampled_ratings = broadcast(
        bounded_sample(rated_docs, "doc_id", rated_docs.count(), training_rows)
    )
    examples = texts.join(sampled_ratings, "doc_id").where(col("text").rlike(r"\S"))
    examples = examples.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    features_df = examples.withColumn(
        "features", map_text_batches(text_features, _FEATURES_TYPE)
    )
    training_df = stage(
        features_df.select("doc_id", "grade", "features.*"), "rated-features"
    )

    grade_counts = dict(sorted(training_df.groupBy("grade").count().collect()))
    if len(grade_counts) < 2:
        return QualityModel(tuple(grade_counts))
    vocabulary = _select_terms_by_chi_squared(training_df, grade_counts, max_terms)
    selected = F.filter(
        arrays_zip("terms", "strengths"), lambda t: t["terms"].isin(vocabulary.tolist())
    )
    pruned_df = training_df.withColumns(
        {"terms": selected["terms"], "strengths": selected["strengths"]}
    )
    table = pruned_df.toArrow().sort_by("doc_id")
    (terms, terms_per_doc), (strengths, _), (style, _) = (
        unpack_lists(table[name].combine_chunks()) for name in _FEATURES_TYPE.names
    )
    features = np.hstack(
        (np.zeros((len(table), len(vocabulary))), style.reshape(len(table), -1))
    )
    features[
        np.repeat(np.arange(len(table)), terms_per_doc),
        np.searchsorted(vocabulary, terms),
    ] = strengths
    levels = np.searchsorted(list(grade_counts), table["grade"].to_numpy())
    weights, thresholds = fit_cumulative_link(features, levels, ridge)
    model_params = (
        thresholds,
        vocabulary,
        weights[: len(vocabulary)],
        weights[len(vocabulary) :],
    )
    return QualityModel(
        tuple(grade_counts), *(tuple(values.tolist()) for values in model_params)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of a grade >= ``min_grade``) and ``kept``.

    A document is kept if its tail probability is at least ``min_probability``. Null or blank texts
    get null scores and are not kept. A model fitted without ratings also gives null scores, but
    keeps all non-blank texts. All rows are returned, including duplicates. The three columns
    overwrite existing columns of the same name, and all other columns pass through.
    """
    vocabulary = np.array(model.terms, np.int64)
    term_weights = np.array(model.term_weights)
    style_weights = np.array(model.style_weights)

    def compute_latent_score(text: bytes) -> float | None:
        if not text or text.isspace():
            return None
        terms, strengths, style = text_features(text)
        positions = np.searchsorted(terms, vocabulary)
        is_present = np.searchsorted(terms, vocabulary, side="right") > positions
        return (
            strengths[positions[is_present]] @ term_weights[is_present]
            + style @ style_weights
        )

    latent_score = map_text_batches(compute_latent_score, pa.float64())
    one_if_scored = when(latent_score.isNotNull(), 1.0)
    if not model.grades:
        expected_grade = tail_prob = lit(None).cast("double")
    else:
        tail_probs = [
            one_if_scored,
            *(
                1 / (1 + exp(threshold - latent_score))
                for threshold in model.thresholds
            ),
        ]
        increments = np.diff(model.grades, prepend=0).tolist()
        expected_grade = sum(
            increment * prob for increment, prob in zip(increments, tail_probs)
        )
        passing_probs = (
            prob for grade, prob in zip(model.grades, tail_probs) if grade >= min_grade
        )
        tail_prob = next(passing_probs, 0 * one_if_scored)
    is_kept = coalesce(tail_prob >= min_probability, latent_score.isNotNull())
    return docs.withColumns(
        {
            "expected_grade": expected_grade,
            "tail_probability": tail_prob,
            "kept": is_kept,
        }
    )


def _select_terms_by_chi_squared(
    training_df: DataFrame, grade_counts: dict[float, int], max_terms: int
) -> np.ndarray:
    """Return the terms whose strength varies most across grades by chi-squared, sorted by hash.

    To correct for multiple comparisons, a term must exceed the largest statistic expected by chance
    among all terms tested. Otherwise a text's score would accumulate spurious weights from hundreds
    of uninformative words.
    """
    terms = training_df.select("grade", inline(arrays_zip("terms", "strengths")))
    strength = col("strengths").cast("double")
    num_docs = sum(grade_counts.values())
    mean = F.sum(strength) / num_docs
    squares_by_grade = (
        or_zero(sum_if(col("grade") == g, strength)) ** 2 / n
        for g, n in grade_counts.items()
    )
    variance = greatest(F.sum(strength**2) / num_docs - mean**2, lit(1e-9))
    chi_squared = F.round((sum(squares_by_grade) - num_docs * mean**2) / variance, 6)
    scored_terms = terms.groupBy("terms").agg(chi_squared.alias("chi_squared"))
    num_term_occurrences = training_df.select(F.sum(F.size("terms"))).first()[0]
    significant_terms = scored_terms.where(
        col("chi_squared") > 2 * math.log(num_term_occurrences + 1)
    )
    top_terms = (
        significant_terms.orderBy(desc("chi_squared"), "terms")
        .limit(max_terms)
        .collect()
    )
    return np.sort(np.array([term for term, _ in top_terms], np.int64))

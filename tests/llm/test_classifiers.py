"""Tests for the quality and language models: core algorithms, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32, when

from seepmeter.llm import queries
from seepmeter.llm.cross_parsing import (
    WINDOW_BYTES,
    TextWindows,
    build_suffix_automaton,
)
from seepmeter.llm.language import fit_language_model, identify_languages
from seepmeter.llm.ordinal import fit_cumulative_link
from seepmeter.llm.quality import fit_quality_model, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_rows

RATINGS_SCHEMA = "doc_id long, grade int"


def generate_graded_text(seed: int, grade: int) -> str:
    """Generate synthetic text, with more deliberate corruption at lower grades."""
    text = generate_text(seed)
    return {1: text.upper().replace(" ", "!!! "), 3: f"{text} blorx blorxes", 4: text}[
        grade
    ]


def test_cumulative_link_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-2, 0.5, 1]
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted_params = np.concatenate(fit_cumulative_link(features, levels, ridge=0.1))
    assert fitted_params == pytest.approx(weights + thresholds, abs=0.08)


def test_quality_model_drops_junk_and_toxic_and_keeps_clean_held_out_documents(
    spark, data_root
):
    docs, labels = (
        queries.read(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels")
    )
    rated_df = docs.join(queries.labels_to_ratings(labels), "doc_id")
    is_held_out = crc32("text") % 4 == 0
    model = fit_quality_model(docs, rated_df.where(~is_held_out))
    scores_by_grade = (
        score_quality(rated_df.where(is_held_out), model, queries.CLEAN)
        .toPandas()
        .groupby("grade")
    )
    junk_keep_rate, toxic_keep_rate, clean_keep_rate = scores_by_grade.kept.mean()
    assert junk_keep_rate <= 0.02 and toxic_keep_rate <= 0.1 and clean_keep_rate >= 0.98
    assert scores_by_grade.expected_grade.mean().tolist() == pytest.approx(
        [0, 1, 2], abs=0.15
    )


def test_quality_model_preserves_grade_scale_and_handles_edge_cases(spark):
    grades = {n: (1, 3, 4)[n % 3] for n in range(300)}
    rows = [(n, generate_graded_text(n, grade)) for n, grade in grades.items()]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, *rows[:9], (None, "x"), (300, None)])
    )
    edge_case_ratings = [(0, 4), (1, None), (None, 9), (300, 9), (999, 9)]
    ratings_df = spark.createDataFrame(
        [*grades.items(), *edge_case_ratings], RATINGS_SCHEMA
    )
    model = fit_quality_model(docs, ratings_df, training_rows=200)
    assert model.grades == (1, 3, 4) and model.thresholds[0] < model.thresholds[1]

    unseen_texts = [
        *(generate_graded_text(1000, grade) for grade in (1, 3, 4, 4)),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_quality(
        with_conflicting_columns(make_documents_df(spark, enumerate(unseen_texts))),
        model,
        3,
    )
    assert physical_plan(scored_df).count("EvalPython") == 1
    scores = collect_rows(scored_df, "expected_grade", "tail_probability", "kept")
    assert [grade for grade, *_ in scores[:4]] == pytest.approx([1, 3, 4, 4], abs=0.1)
    assert [is_kept for *_, is_kept in scores[:4]] == [False, True, True, True]
    assert scores[4:7] == [(None, None, False)] * 3
    assert all(
        1 <= grade <= 4 and 0 <= tail_prob <= 1 for grade, tail_prob, _ in scores[7:]
    )


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([], (None, None, True)), ([(0, 2)], (2, 1, True)), ([(0, 1)], (1, 0, False))],
)
def test_quality_scores_are_constant_with_fewer_than_two_grades(
    spark, ratings, expected
):
    docs = make_documents_df(spark, [(0, "one"), (1, "two"), (2, None)])
    model = fit_quality_model(docs, spark.createDataFrame(ratings, RATINGS_SCHEMA))
    scores = collect_rows(
        score_quality(docs, model, 2), "expected_grade", "tail_probability", "kept"
    )
    assert scores == [expected, expected, (None, None, False)]
    assert score_quality(make_documents_df(spark, []), model, 2).collect() == []


def reference_phrase_count(text: bytes, sample: bytes) -> int:
    num_splits, start = 0, 0
    for end in range(1, len(text)):
        if end % WINDOW_BYTES == 0:
            start = end
        elif text[start : end + 1] not in sample:
            num_splits, start = num_splits + 1, end
    return num_splits + 1


@settings(deadline=None, database=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", min_size=1, max_size=40), min_size=1),
)
def test_suffix_automaton_parses_longest_matches(sample, texts):
    texts = [text.encode() for text in (*texts, texts[0] * 50)]
    counts = TextWindows(texts).phrase_counts(build_suffix_automaton(sample.encode()))
    assert counts.tolist() == [
        reference_phrase_count(text, sample.encode()) for text in texts
    ]


def test_predicts_held_out_languages_without_label_leakage(spark, sample_dir, tmp_path):
    docs = queries.read(spark, sample_dir, "documents")
    true_langs = dict(collect_rows(docs, "doc_id", "lang"))
    predictions = sorted(collect_rows(queries.predicted_languages(spark, sample_dir)))
    held_out_ids = [n for n in true_langs if zlib.crc32(str(n).encode()) % 4 == 2]
    assert [n for n, is_held_out, *_ in predictions if is_held_out] == sorted(
        held_out_ids
    )
    assert (
        np.mean(
            [
                lang == true_langs[n]
                for n, is_held_out, lang, _ in predictions
                if is_held_out
            ]
        )
        >= 0.99
    )
    assert all(0 <= score <= 1 for *_, score in predictions)

    masked_lang = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    masked_df = docs.withColumn("lang", masked_lang).repartition(3)
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        sorted(collect_rows(queries.predicted_languages(spark, str(tmp_path))))
        == predictions
    )


def test_identifies_rare_languages_and_marks_texts_without_letters_undetermined(spark):
    doc_counts = {"aa": 600, "bb": 30, "cc": 3}
    rows = [
        (n, generate_text(n, lang=lang), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    edge_case_rows = [
        (None, generate_text(1), "aa"),
        (1, "label", None),
        (2, None, "dd"),
        (3, "123", "dd"),
        rows[0],
    ]
    model = fit_language_model(
        with_conflicting_columns(make_documents_df(spark, rows + edge_case_rows))
    )
    assert list(model.automata) == list(SYLLABLES)

    mostly_bb = generate_text(7, 600) + generate_text(8, 6000, "bb")
    texts = [
        *(generate_text(9999, 12, lang) for lang in SYLLABLES),
        mostly_bb,
        "言語判定の試験です",
        *EDGE_CASE_TEXTS,
    ]
    unseen_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    predictions_df = identify_languages(unseen_df, model)
    assert physical_plan(predictions_df).count("EvalPython") == 1
    predictions = collect_rows(predictions_df, "lang_pred", "score")
    assert [lang for lang, score in predictions[:5] if score > 0.5] == [
        "aa",
        "bb",
        "cc",
        "bb",
    ]
    assert predictions[4][1] < 0.1
    assert predictions[5:9] == [("und", 0)] * 4
    assert all(lang in SYLLABLES for lang, _ in predictions[9:])


def test_language_model_handles_empty_input_and_rejects_too_many_languages(spark):
    model = fit_language_model(make_documents_df(spark, []))
    docs = make_documents_df(spark, [(1, "one", "aa"), (2, "two", "bb")])
    assert (
        collect_rows(identify_languages(docs, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(docs, max_languages=1)


def test_breaks_language_ties_alphabetically(spark):
    docs = make_documents_df(spark, [(1, "same words", "bb"), (2, "same words", "aa")])
    predictions_df = identify_languages(docs, fit_language_model(docs))
    assert collect_rows(predictions_df, "lang_pred", "score") == [("aa", 0.5)] * 2

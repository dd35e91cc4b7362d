"""Tests for pre-tokenization, encoding, decoding and token counts against regex and tiktoken."""

import hashlib
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from seepmeter.llm import bpe, queries, token_counts
from seepmeter.llm.pretokens import SPLIT_PATTERN, split_words
from seepmeter.llm.statements import CORPUS_SIZES_SQL
from seepmeter.llm.token_counts import (
    TokenLedger,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from seepmeter.llm.vocabulary import Vocabulary, merge_by_rank
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    build_tiktoken_encoding,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, connect_duckdb, collect_rows, stopped_at

TEXT_FRAGMENTS = [*"'strevmld'S aé漢7٣²!😀\n\t\x00\x1c\x85 ́", "'re", "'ll", "  "]
TOKEN_COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_bytes long, n_tokens long"
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(queries.TRAINING_TOKENIZER)


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_split_words_matches_regex_pattern(texts):
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    words, counts = split_words(pa.array(texts, pa.string()))
    assert words.to_pylist() == [word.encode() for text in expected for word in text]
    assert counts.tolist() == [len(text) for text in expected]


def test_merge_by_rank_matches_tiktoken_on_long_words(vocabulary):
    rng = random.Random(0)
    encoding = build_tiktoken_encoding(vocabulary)
    for alphabet in ("a", "eth", "abcdefghé漢", "!=-", " "):
        word = "".join(rng.choices(alphabet, k=3001))
        assert merge_by_rank(
            word.encode(), vocabulary.ranks
        ) == encoding.encode_ordinary(word)


@pytest.mark.parametrize("frequent_word_bytes", [0, 5000, 2**30])
def test_edge_case_rows_round_trip_at_any_broadcast_size(
    spark, configure, like_a_cluster, vocabulary, frequent_word_bytes
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (4, "two"),
        (None, "x" * 5000),
        (None, generate_text(1)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    encoded_df = bpe.encode(docs_df, vocabulary, ["outline"], True, frequent_word_bytes)
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    assert collect_rows(bpe.decode(encoded_df, vocabulary)) == [
        (doc_id, "clash", encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]


def test_single_step_round_trip_handles_edge_case_rows(spark, vocabulary):
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    rows = bpe.round_trip(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), vocabulary
    ).collect()
    for text, row in zip(EDGE_CASE_TEXTS, sorted(rows), strict=True):
        ids = encode(text or "")
        assert row[1:] == (
            ids,
            struct.pack(f"<{len(ids)}I", *ids),
            (text or "").encode(),
        )


def test_lexicon_has_one_row_per_distinct_word(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(bpe, "WORDS_PER_TALLY", 10)
    texts = [generate_text(seed) for seed in range(30)]
    lexicon_df = bpe.build_lexicon(
        make_documents_df(spark, enumerate(texts)), vocabulary
    )
    word_counts = Counter(
        word.encode() for text in texts for word in regex.findall(SPLIT_PATTERN, text)
    )
    assert sorted(collect_rows(lexicon_df, "word", "occurrences")) == sorted(
        word_counts.items()
    )


def test_unknown_ids_decode_to_null_and_empty_input_encodes_to_no_rows(
    spark, vocabulary
):
    partial_utf8_id = vocabulary.ranks[b"\xc3"]
    token_id_lists = [[], [partial_utf8_id], None, [1, None], [1, -1], [1, 10**6]]
    decoded_df = bpe.decode(
        spark.createDataFrame(zip(token_id_lists), "token_ids array<int>"), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"",
        b"\xc3",
        None,
        None,
        None,
        None,
    ]
    assert bpe.encode(make_documents_df(spark, []), vocabulary).collect() == []


def test_token_digests_match_tiktoken_on_sample_corpus(spark, sample_dir, vocabulary):
    def compute_digests(text: str) -> tuple:
        ids = encoding.encode_ordinary(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    encoding = build_tiktoken_encoding(vocabulary)
    texts = collect_rows(queries.read(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [(doc_id, *compute_digests(text)) for doc_id, text in texts]
    assert_same_rows(queries.token_digests(spark, sample_dir).collect(), expected)


def test_count_tokens_handles_edge_case_rows_for_each_tokenizer(spark):
    vocabularies = [Vocabulary.load(name) for name in queries.COUNTED_TOKENIZERS]
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)), vocabularies
    )
    encodings = {
        vocabulary.version: build_tiktoken_encoding(vocabulary)
        for vocabulary in vocabularies
    }
    expected = [
        (doc_id, version, len(encoding.encode_ordinary(text or "")))
        for version, encoding in encodings.items()
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_rows(counts_df, "doc_id", "tokenizer", "n_tokens"), expected
    )
    assert count_tokens(make_documents_df(spark, []), vocabularies).collect() == []


def test_ledger_applies_deltas_exactly_once_across_crashes_and_replays(spark, tmp_path):
    def make_counts_df(*rows):
        return spark.createDataFrame(
            [(*group, "v1", 1, tokens) for *group, tokens in rows], TOKEN_COUNTS_SCHEMA
        )

    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.totals().collect() == []
    batches = {
        "2025/01-load": insert_deltas(
            make_counts_df(("a", "en", 10), ("a", "en", 20), ("b", None, 5))
        ),
        "nothing": insert_deltas(make_counts_df()),
        "takedown": delete_deltas(make_counts_df(("a", "en", 20))),
        7: update_deltas(
            make_counts_df(("b", None, 5), ("a", "en", 10)),
            make_counts_df(("b", "de", 6), ("a", "en", 8)),
        ),
    }
    for batch_id, deltas in batches.items():
        with stopped_at(token_counts, "write_note"):
            ledger.commit(batch_id, deltas)
        assert ledger.commit(batch_id, deltas)
    reopened_ledger = TokenLedger(spark, str(tmp_path))
    assert not any(
        reopened_ledger.commit(batch_id, deltas) for batch_id, deltas in batches.items()
    )
    assert reopened_ledger.batches() == list(map(str, batches))
    assert sorted(collect_rows(reopened_ledger.totals())) == [
        ("a", "en", "v1", 1, 1, 8),
        ("b", "de", "v1", 1, 1, 6),
    ]
    assert sorted(collect_rows(reopened_ledger.totals("2025/01-load"), "n_tokens")) == [
        (5,),
        (30,),
    ]


def test_token_totals_is_idempotent(spark, sample_dir, vocabulary, tmp_path):
    for _ in range(2):
        totals_df = queries.token_totals(spark, sample_dir, output_dir=str(tmp_path))
    connection = connect_duckdb(sample_dir)
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    corpus_sizes_df = totals_df.where(col("tokenizer") == vocabulary.version).drop(
        "tokenizer", "n_tokens"
    )
    assert_same_rows(
        corpus_sizes_df.collect(), connection.sql(CORPUS_SIZES_SQL).fetchall()
    )

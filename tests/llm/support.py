"""Helpers for building small corpora and embedding tables. All texts are synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seepmeter.llm.pretokens import SPLIT_PATTERN
from seepmeter.llm.vocabulary import Vocabulary

SYLLABLES = {
    "aa": "ka lo mi na tu ra se vi".split(),
    "bb": "sch ung ör berg zw ick pfe heit".split(),
    "cc": "да не по сто ви ра ко ли".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row node shard slice slices identity root draw count order word words copies score
    kept features grade cell content pivots decoded outline rate size sign findings""".split()


def generate_text(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", ",", "."]) for word in words
    ).capitalize()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1234 !?",
    "one",
    "ÀB c d İK 😀\x00x  \n\n it's <|endoftext|> ",
    generate_text(0, 70_000),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows; the last two default to null."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string, source string"
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (vec_id, embedding, label) rows."""
    typed_rows = [
        (
            vec_id,
            None if vector is None else [x if x is None else float(x) for x in vector],
            label,
        )
        for vec_id, vector, label in rows
    ]
    return spark.createDataFrame(
        typed_rows, "vec_id long, embedding array<double>, label int"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must neither read nor fail on."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], lit("clash"))
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """Build a tiktoken encoding to use as the reference tokenizer for full texts."""
    return tiktoken.Encoding(
        "expected",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )

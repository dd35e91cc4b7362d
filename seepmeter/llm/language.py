"""Language identification by cross-parsing entropy.

Each language is modelled by a suffix automaton built from a sample of its labelled text. A document
is split into the longest phrases that occur in that sample. Each phrase costs log2(sample length)
bits, which makes samples of different lengths comparable. The lowest-cost language is predicted.

The automata are built on the executors and broadcast, so documents are parsed without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    create_map,
    explode,
    lit,
    row_number,
    xxhash64,
)

from seepmeter.llm.batches import (
    CHUNK_BYTES,
    map_text_batches,
    split_by_cost,
    as_utf8_text,
)
from seepmeter.llm.cross_parsing import (
    WINDOW_BYTES,
    TextWindows,
    build_suffix_automaton,
)

UNDETERMINED = "und"
TRAINING_ROWS = 400
SAMPLE_BYTES = 65_536
MAX_LANGUAGES = 256
PASSAGE_BYTES = 256
# Adjacent phrases are highly correlated, so a margin of this many bits only doubles the odds.
BITS_PER_DOUBLING = 8

_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """The sample length and suffix automaton transition table for each language."""

    automata: Mapping[str, tuple[int, np.ndarray]]


def normalise(text: bytes) -> bytes:
    """Lowercase the text, strip ASCII digits and symbols, and surround words with single spaces.

    Returns empty bytes if the text contains no letters.
    """
    decoded = text.decode()
    if not any(map(str.isalpha, decoded)):
        return b""
    return b" ".join(
        [b"", *decoded.lower().encode().translate(_LETTERS_ONLY_TABLE).split(), b""]
    )


def fit_language_model(
    labelled_df: DataFrame,
    training_rows: int = TRAINING_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on at most ``training_rows`` documents per ``lang``, sampled by doc_id hash.

    Texts are split into passages, which are deduplicated and sampled up to ``sample_bytes``. Rows
    with a null label or no letters are ignored. The model uses at most 36 bytes per sampled byte.
    Raises ``ValueError`` if there are more than ``max_languages`` distinct labels.
    """
    valid_df = labelled_df.select(
        col("lang").cast("string"), xxhash64("doc_id").alias("draw"), "text"
    ).where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    # Rank only the hashes, then filter on each language's cutoff to avoid shuffling the texts.
    hashes_df = _sample_per_language(valid_df.select("lang", "draw"), training_rows)
    cutoffs = hashes_df.groupBy("lang").agg(F.max("draw")).take(max_languages + 1)
    if len(cutoffs) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    if not cutoffs:
        return LanguageModel({})
    cutoff_by_lang = create_map(*(lit(value) for pair in cutoffs for value in pair))
    train_df = valid_df.where(col("draw") <= cutoff_by_lang[col("lang")])

    passage = explode(map_text_batches(_split_passages, pa.list_(pa.binary()))).alias(
        "passage"
    )
    passages_df = (
        train_df.select("lang", passage)
        .distinct()
        .withColumn("draw", xxhash64("passage"))
    )
    sampled_df = _sample_per_language(
        passages_df, max(1, sample_bytes // PASSAGE_BYTES)
    )
    grouped_df = sampled_df.groupBy("lang").agg(
        collect_list("passage").alias("passages")
    )

    def build_automata(samples: pa.Array) -> pa.Array:
        texts = (
            b"".join(sorted(s, key=xxhash.xxh64_intdigest)) for s in samples.to_pylist()
        )
        automata = [
            (len(text), build_suffix_automaton(text).tobytes()) for text in texts
        ]
        return pa.array(
            automata, pa.struct({"length": pa.int64(), "moves": pa.binary()})
        )

    build_udf = arrow_udf(build_automata, "length long, moves binary")
    rows = (
        grouped_df.repartition(len(cutoffs))
        .select("lang", build_udf("passages"))
        .collect()
    )
    return LanguageModel(
        {
            lang: (length, np.frombuffer(transitions, np.int32).reshape(-1, 3))
            for lang, (length, transitions) in sorted(rows)
        }
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed only from each row's full ``text``.

    The score, from 0 to 1, is the predicted language's normalised odds times the fraction of the
    text's bytes that extend a phrase. It is therefore low both for ambiguous text and for text
    unlike any known language. Ties are broken by language name, in ascending order.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the
    model is empty. All rows are preserved, including duplicates. The two output columns replace
    existing columns of the same names, and all other columns pass through.
    """
    automata_bc = docs_df.sparkSession.sparkContext.broadcast(
        dict(sorted(model.automata.items()))
    )

    def predict(texts: pa.Array) -> pa.Array:
        labels = np.array([*automata_bc.value, UNDETERMINED], object)
        label_ids = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        costs = pc.binary_length(texts).to_numpy() + WINDOW_BYTES
        for span in split_by_cost(costs, 2 * CHUNK_BYTES):
            normalised = [normalise(text) for text in texts[span].to_pylist()]
            non_empty_idx = span.start + np.flatnonzero(
                [bool(text) for text in normalised]
            )
            if len(non_empty_idx) and automata_bc.value:
                preds = _predict_languages(
                    [text for text in normalised if text], automata_bc.value
                )
                label_ids[non_empty_idx], scores[non_empty_idx] = preds
        columns = pa.array(labels[label_ids], pa.string()), pa.array(scores)
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    prediction = arrow_udf(predict, "lang string, score double")(
        as_utf8_text().cast("binary")
    )
    return docs_df.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _sample_per_language(df: DataFrame, limit: int) -> DataFrame:
    """Keep the ``limit`` rows with the lowest ``draw`` hash per language.

    Spark applies the limit before the shuffle.
    """
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return df.withColumn("rank", rank).where(col("rank") <= limit)


def _split_passages(text: bytes) -> list[bytes]:
    normalised = normalise(text)
    return [
        normalised[i : i + PASSAGE_BYTES]
        for i in range(0, len(normalised), PASSAGE_BYTES)
    ]


def _predict_languages(
    texts: list[bytes], automata: Mapping[str, tuple[int, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the lowest-cost language and the confidence score for each text."""
    windows = TextWindows(texts)
    counts = np.array(
        [windows.phrase_counts(transitions) for _, transitions in automata.values()]
    )
    bits = counts * np.log2([[length + 1] for length, _ in automata.values()])
    label_ids = bits.argmin(axis=0)
    odds = np.exp2((bits.min(axis=0) - bits) / BITS_PER_DOUBLING)
    phrase_breaks = counts[label_ids, np.arange(len(texts))] - 1
    continuation_ratio = 1 - phrase_breaks / np.array([len(text) - 1 for text in texts])
    return label_ids, continuation_ratio / odds.sum(axis=0)

"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

Each corpus change is counted once, as signed rows: +1 for an insert and -1 for a delete. An update
is a delete plus an insert. Totals are additive, so the cost of a batch depends on its own documents
rather than on the corpus size, and batches can be applied in any order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, octet_length

from seepmeter.llm.batches import (
    Batches,
    rechunk_batches,
    lengths_to_offsets,
    as_utf8_text,
)
from seepmeter.llm.pretokens import split_words
from seepmeter.llm.vocabulary import Vocabulary, make_word_encoder
from seepmeter.schemas import LONG, TEXT, build_schema
from seepmeter.sources.files import list_dir, write_note
from seepmeter.sources.tables import empty_df

DIMENSIONS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")

_TOTALS = build_schema(
    **dict.fromkeys(DIMENSIONS, TEXT), **dict.fromkeys(MEASURES, LONG)
)


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Count the tokens in each input row for each tokenizer version.

    Returns doc_id, source, lang, n_bytes, tokenizer and n_tokens. Counts are exact, cover the full
    text and exclude special tokens. Null and empty texts are documents with 0 tokens, and duplicate
    rows are each counted. Empty input gives an empty result; other columns are ignored.
    """
    ranks_by_version = {
        vocabulary.version: vocabulary.ranks for vocabulary in vocabularies
    }
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks_by_version)

    def count_partition_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoders = {
            version: make_word_encoder(ranks)
            for version, ranks in broadcast_ranks.value.items()
        }
        for chunk in rechunk_batches(batches, "text"):
            words, words_per_text = split_words(chunk["text"])
            dict_encoded = words.dictionary_encode()
            distinct_words = dict_encoded.dictionary.to_pylist()
            for version, encode in encoders.items():
                tokens_per_word = np.fromiter(
                    map(len, map(encode, distinct_words)), np.int32, len(distinct_words)
                )
                token_offsets = lengths_to_offsets(
                    tokens_per_word[dict_encoded.indices.to_numpy()]
                )
                tokens_per_text = pa.array(
                    np.diff(token_offsets[lengths_to_offsets(words_per_text)])
                )
                output_batch = chunk.drop_columns("text")
                output_batch = output_batch.append_column(
                    "tokenizer", pa.repeat(version, len(chunk))
                )
                yield output_batch.append_column("n_tokens", tokens_per_text)

    texts = docs.select(
        "doc_id",
        col("source").cast("string"),
        col("lang").cast("string"),
        octet_length(as_utf8_text()).cast("long").alias("n_bytes"),
        as_utf8_text().alias("text"),
    )
    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        count_partition_tokens, f"{passthrough_ddl}, tokenizer string, n_tokens long"
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas from the token counts of inserted documents."""
    return counts.withColumn("sign", lit(1))


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas from the previous token counts of deleted documents."""
    return counts.withColumn("sign", lit(-1))


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for documents whose text, source, language or token count changed."""
    return delete_deltas(before).unionByName(insert_deltas(after))


class TokenLedger:
    """Versioned token totals stored in a directory, with a commit log of the applied batches.

    A commit writes a new snapshot of the totals and then creates one log entry, whose file name
    holds all the commit metadata. The snapshot is not visible until that entry exists, so a commit
    that fails at any point can be retried. Only one writer is supported at a time, and readers
    always see a complete snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return list(self._versions())

    def totals(self, after_batch: str | None = None) -> DataFrame:
        """Return document, byte and token totals by source, lang and tokenizer.

        Reads the snapshot committed by ``after_batch``, or the latest one by default. A null source
        or language forms its own group. Groups that net to zero are omitted, and a group whose
        deletes precede its inserts is negative until the inserts arrive.
        """
        versions = self._versions()
        if after_batch is None and not versions:
            return empty_df(self._spark, _TOTALS)
        version = versions[
            next(reversed(versions)) if after_batch is None else after_batch
        ]
        return self._spark.read.schema(_TOTALS).parquet(
            f"{self._folder}/totals/{version}"
        )

    def commit(self, batch_id: str | int, deltas: DataFrame) -> bool:
        """Apply signed deltas and return True, or return False if the batch is already committed."""
        committed_batches = self.batches()
        if str(batch_id) in committed_batches:
            return False
        sign = col("sign").cast("long")
        signed_measures = sign, sign * col("n_bytes"), sign * col("n_tokens")
        changes = deltas.select(*DIMENSIONS, *signed_measures).toDF(
            *DIMENSIONS, *MEASURES
        )
        sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in MEASURES)
        totals = self.totals().unionByName(changes).groupBy(*DIMENSIONS).agg(*sums)
        nonzero_totals = totals.where(greatest(*(F.abs(name) for name in MEASURES)) > 0)
        version = uuid.uuid4().hex
        nonzero_totals.write.parquet(f"{self._folder}/totals/{version}")
        log_entry = (
            f"{len(committed_batches):010d}-{version}-{quote(str(batch_id), safe='')}"
        )
        write_note(self._spark, f"{self._folder}/commits/{log_entry}", None)
        return True

    def _versions(self) -> dict[str, str]:
        log_entries = (
            name.split("-", 2)
            for name in list_dir(self._spark, f"{self._folder}/commits")
        )
        return {unquote(batch_id): version for _, version, batch_id in log_entries}

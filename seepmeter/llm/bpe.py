"""Byte-level BPE over a corpus, with each distinct word encoded once.

1. Build the lexicon: count the words of all texts in one global shuffle and encode each one.
2. Join the token ids back to the word occurrences. The most frequent words would be hot keys in
   that join, so as many as fit a byte budget are broadcast. All other occurrences are exploded
   with their positions and go through a shuffle join.
3. Reassemble each document by position from its ``outline``, a varint sequence of frequent-word
   indices with placeholders for rare words. Outlines are about a third of the size of the texts,
   which are never shuffled.

Decoding looks up the ids in the broadcast token-byte table, which preserves their order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    floor,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from seepmeter.llm.batches import (
    Batches,
    rechunk_batches,
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    split_by_cost,
    as_utf8_text,
    unpack_lists,
)
from seepmeter.llm.pretokens import split_words
from seepmeter.llm.vocabulary import Vocabulary, make_word_encoder
from seepmeter.plans.staging import releasing_shuffles, stage

FREQUENT_WORD_BYTES = 20 * 2**20
# Below this count, broadcasting a word costs more than shuffling its occurrences.
MIN_OCCURRENCES = 4
WORDS_PER_TALLY = 2**20
ITEMS_PER_CHUNK = 2**20

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_RARE_WORD_MARKER = 0


def build_lexicon(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word``, as UTF-8 bytes, with its ``occurrences`` and ``token_ids``."""
    ranks_bc = docs_df.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_word = make_word_encoder(ranks_bc.value)
        for words in batches:
            yield pa.array(map(encode_word, words.to_pylist()), pa.list_(pa.int32()))

    counts_df = docs_df.select(as_utf8_text().alias("text")).mapInArrow(
        _count_words, "word binary, count long"
    )
    words_df = counts_df.groupBy("word").agg(F.sum("count").alias("occurrences"))
    lexicon_df = words_df.withColumn(
        "token_ids", arrow_udf(encode_words, "array<int>")("word")
    )
    with releasing_shuffles(docs_df.sparkSession):
        return stage(lexicon_df, "lexicon")


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    carry: Sequence[str] = (),
    keep_order: bool = False,
    frequent_word_bytes: int = FREQUENT_WORD_BYTES,
) -> DataFrame:
    """Tokenise each row, returning doc_id, the ``carry`` pass-through columns and ``token_ids``.

    The ids match tiktoken's output without special tokens. ``keep_order`` preserves the input row
    order, at the cost of shuffling the outlines again. ``frequent_word_bytes`` affects only the
    query plan. ``docs_df`` is scanned three times, so it should be a materialised table.

    Null and empty texts produce no ids. Rows with null or duplicate doc_ids are encoded normally,
    each from its own text. Empty input gives empty output, and other columns are ignored.
    """
    parts_df, reassemble = _prepare_encoding(
        docs_df, vocabulary, carry, keep_order, frequent_word_bytes
    )
    encoded_df = parts_df.mapInArrow(reassemble, _encoded_schema(parts_df))
    return encoded_df.select("row.*", "token_ids")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes decoded from each row's ``token_ids``.

    It is null if the list is null or contains a null or out-of-vocabulary id. All rows are kept,
    an existing ``decoded`` column is replaced, and other columns pass through.
    """
    token_bytes_bc = _broadcast_token_bytes(encoded_df.sparkSession, vocabulary)

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return _decode_token_ids(token_ids, token_bytes_bc.value)

    return encoded_df.withColumn(
        "decoded", arrow_udf(decode_batch, "binary")("token_ids")
    )


def round_trip(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    carry: Sequence[str] = (),
    keep_order: bool = False,
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one step, using half as many Python workers.

    Also adds ``packed_ids``, the ids as little-endian unsigned 32-bit integers.
    """
    parts_df, reassemble = _prepare_encoding(
        docs_df, vocabulary, carry, keep_order, FREQUENT_WORD_BYTES
    )
    token_bytes_bc = _broadcast_token_bytes(docs_df.sparkSession, vocabulary)

    def encode_and_decode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in reassemble(batches):
            ids, lengths = unpack_lists(batch["token_ids"])
            packed = pack_bytes(
                ids.astype("<u4").view(np.uint8), 4 * lengths_to_offsets(lengths)
            )
            decoded = _decode_token_ids(batch["token_ids"], token_bytes_bc.value)
            yield batch.append_column("packed_ids", packed).append_column(
                "decoded", decoded
            )

    schema = (
        _encoded_schema(parts_df)
        .add("packed_ids", BinaryType())
        .add("decoded", BinaryType())
    )
    return parts_df.mapInArrow(encode_and_decode, schema).select(
        "row.*", *schema.names[1:]
    )


def _prepare_encoding(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    carry: Sequence[str],
    keep_order: bool,
    frequent_word_bytes: int,
) -> tuple[DataFrame, Callable[[Batches], Batches]]:
    """Return each row's outline joined to its rare-word token ids, and a function to merge them."""
    lexicon_df = build_lexicon(docs_df, vocabulary)
    is_frequent = _is_frequent(lexicon_df, frequent_word_bytes)
    frequent = (
        lexicon_df.where(is_frequent).toArrow().sort_by([("occurrences", "descending")])
    )
    sc = docs_df.sparkSession.sparkContext
    frequent_words = sc.broadcast(frequent["word"].combine_chunks())
    frequent_ids = sc.broadcast(frequent["token_ids"].combine_chunks())

    texts_df = docs_df.select(
        coalesce(col("doc_id").cast("string"), lit("")).alias("doc_id"),
        xxhash64(as_utf8_text()).alias("text_hash"),
        struct("doc_id", *carry).alias("row"),
        as_utf8_text().alias("text"),
    )
    occurrences_df = texts_df.drop("row").mapInArrow(
        partial(_locate_rare_words, frequent=frequent_words),
        "doc_id string, text_hash long, position int, word binary",
    )
    rare_ids_df = (
        occurrences_df.join(lexicon_df.where(~is_frequent), "word")
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_set(struct("position", "token_ids"))).alias("places"))
        .select(*_DOCUMENT_KEY, col("places.token_ids").alias("rare_ids"))
    )
    with releasing_shuffles(docs_df.sparkSession):
        rare_ids_df = stage(rare_ids_df, "rare-words")
    outlines_df = texts_df.mapInArrow(
        partial(_encode_word_indices, frequent=frequent_words),
        StructType(texts_df.schema.fields[:-1]).add("outline", BinaryType()),
    )
    indexed_df = outlines_df.withColumn("order", monotonically_increasing_id())
    parts_df = indexed_df.join(rare_ids_df, _DOCUMENT_KEY, "left")
    parts_df = (parts_df.orderBy("order") if keep_order else parts_df).select(
        "row", "outline", "rare_ids"
    )
    return parts_df, partial(_assemble_token_ids, frequent_ids=frequent_ids)


def _encoded_schema(parts_df: DataFrame) -> StructType:
    return StructType([parts_df.schema["row"]]).add(
        "token_ids", ArrayType(IntegerType())
    )


def _broadcast_token_bytes(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    table = {"id": list(vocabulary.ranks.values()), "bytes": list(vocabulary.ranks)}
    return spark.sparkContext.broadcast(pa.record_batch(table))


def _decode_token_ids(token_ids: pa.Array, token_bytes: pa.RecordBatch) -> pa.Array:
    """Hash-join the ids to the token-byte table and concatenate the bytes of each list."""
    lengths = token_ids.value_lengths().fill_null(0).to_numpy()
    texts = []
    for span in split_by_cost(lengths, ITEMS_PER_CHUNK):
        tokens = token_bytes["bytes"].take(
            pc.index_in(token_ids[span].flatten(), token_bytes["id"])
        )
        text = pc.binary_join(pack_lists(tokens, lengths[span]), pa.scalar(b""))
        texts.append(pc.if_else(token_ids[span].is_valid(), text, None))
    return pa.concat_arrays(texts)


def _is_frequent(lexicon_df: DataFrame, byte_budget: int) -> Column:
    """Return a predicate for the most frequent words that, with their ids, fit in ``byte_budget``."""
    frequency_bucket = floor(4 * log2("occurrences"))
    entry_bytes = length("word") + 4 * size("token_ids") + 8
    is_broadcast_candidate = col("occurrences") >= MIN_OCCURRENCES
    bucket_sizes = (
        lexicon_df.where(is_broadcast_candidate)
        .groupBy(frequency_bucket)
        .agg(F.sum(entry_bytes))
        .collect()
    )
    for bucket, bucket_bytes in sorted(bucket_sizes, reverse=True):
        byte_budget -= bucket_bytes
        if byte_budget < 0:
            return frequency_bucket > bucket
    return is_broadcast_candidate


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts map-side, so each word is shuffled about once per task."""
    counts = pa.table(
        {"word": pa.array([], pa.binary()), "count": pa.array([], pa.int64())}
    )
    for chunk in rechunk_batches(batches, "text"):
        chunk_counts = pc.value_counts(split_words(chunk["text"])[0])
        combined = pa.concat_tables(
            [counts, pa.table(chunk_counts.flatten(), schema=counts.schema)]
        )
        sums = combined.group_by("word", use_threads=False).aggregate(
            [("count", "sum")]
        )
        counts = sums.rename_columns({"count_sum": "count"})
        if len(counts) >= WORDS_PER_TALLY or counts.nbytes >= 32 * WORDS_PER_TALLY:
            yield from counts.to_batches()
            counts = counts.schema.empty_table()
    yield from counts.to_batches()


def _locate_rare_words(
    batches: Batches, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "text"):
        words, counts = split_words(chunk["text"])
        rare_indices = np.flatnonzero(
            ~pc.is_in(words, frequent.value).to_numpy(zero_copy_only=False)
        )
        doc_offsets = lengths_to_offsets(counts)
        doc_indices = np.searchsorted(doc_offsets, rare_indices, side="right") - 1
        occurrences = chunk.select(_DOCUMENT_KEY).take(doc_indices)
        occurrences = occurrences.append_column(
            "position", pa.array(rare_indices - doc_offsets[doc_indices], pa.int32())
        )
        yield occurrences.append_column("word", words.take(rare_indices))


def _encode_word_indices(
    batches: Batches, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "text"):
        words, counts = split_words(chunk["text"])
        word_indices = (
            pc.add(pc.index_in(words, frequent.value), 1)
            .fill_null(_RARE_WORD_MARKER)
            .to_numpy()
        )
        data, offsets = _to_varints(word_indices)
        outlines = pack_bytes(data, offsets[lengths_to_offsets(counts)])
        yield chunk.drop_columns("text").append_column("outline", outlines)


def _assemble_token_ids(
    batches: Batches, frequent_ids: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "outline", ITEMS_PER_CHUNK):
        outlines = chunk["outline"].to_pylist()
        word_indices, starts = _from_varints(
            np.frombuffer(b"".join(outlines), np.uint8)
        )
        rare_positions = np.flatnonzero(word_indices == _RARE_WORD_MARKER)
        frequent = frequent_ids.value
        rare = chunk["rare_ids"].flatten()
        if len(rare_positions) != len(rare):
            raise RuntimeError("the documents changed while they were being encoded")
        word_indices[rare_positions] = len(frequent) + 1 + np.arange(len(rare))
        word_tokens = pa.concat_arrays([frequent, rare.cast(frequent.type)]).take(
            word_indices - 1
        )
        doc_offsets = np.searchsorted(
            starts, lengths_to_offsets([len(outline) for outline in outlines])
        )
        lengths = np.diff(word_tokens.offsets.to_numpy()[doc_offsets])
        token_ids = pack_lists(word_tokens.flatten(), lengths)
        yield pa.record_batch({"row": chunk["row"], "token_ids": token_ids})


def _to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as varints and return the bytes and their offsets.

    Each byte holds seven bits. Unlike LEB128, the high bit is set on all but a value's first byte.
    """
    widths = np.ones(len(values), np.int8)
    for shift in range(7, 32, 7):
        widths += values >= 1 << shift
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    data[offsets[:-1]] = values & 0x7F
    for byte_index in range(1, widths.max(initial=0)):
        remaining = np.flatnonzero(widths > byte_index)
        data[offsets[remaining] + byte_index] = (
            values[remaining] >> 7 * byte_index
        ) & 0x7F | 0x80
    return data, offsets


def _from_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`_to_varints`, returning the values and their start offsets."""
    starts = np.flatnonzero(data < 0x80)
    widths = np.diff(starts, append=len(data))
    values = data[starts].astype(np.int64)
    for byte_index in range(1, widths.max(initial=0)):
        remaining = np.flatnonzero(widths > byte_index)
        values[remaining] |= (data[starts[remaining] + byte_index] & 0x7F).astype(
            np.int64
        ) << 7 * byte_index
    return values, starts

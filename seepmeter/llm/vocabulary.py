"""Byte-level BPE vocabulary loading and single-word encoding."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path

import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Longer words use a heap-based merge, because tiktoken's merge loop can take quadratic time.
LONG_WORD_BYTES = 2048


@dataclass(frozen=True)
class Vocabulary:
    """A versioned mapping from token to rank, which is both the token id and its merge priority."""

    version: str
    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> Vocabulary:
        """Load a tiktoken rank file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

        Only the driver needs the file. The version combines the file name with a content hash,
        so editing the file produces a new version.
        """
        path = Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], file_name)
        content = path.read_bytes()
        entries = (line.split() for line in content.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return cls(f"{path.stem}@{hashlib.sha256(content).hexdigest()[:8]}", ranks)


def make_word_encoder(ranks: Mapping[bytes, int]) -> Callable[[bytes], list[int]]:
    """Return a function that encodes a single UTF-8 word as token ids."""
    word_encoding = tiktoken.Encoding(
        "whole-words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
    )

    def encode(word: bytes) -> list[int]:
        if len(word) > LONG_WORD_BYTES:
            return merge_by_rank(word, ranks)
        return word_encoding.encode_ordinary(word.decode())

    return encode


def merge_by_rank(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """BPE-encode a word by merging the lowest-ranked adjacent pair until no pair forms a token.

    Ties go to the leftmost pair.
    """
    n_bytes = len(word)
    end_by_start = dict(zip(range(n_bytes), range(1, n_bytes + 1)))
    start_by_end = dict(zip(range(1, n_bytes + 1), range(n_bytes)))
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if 0 < boundary < n_bytes:
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(merge_heap, (rank, start, boundary, end))

    for boundary in range(1, n_bytes):
        push_candidate(boundary)
    while merge_heap:
        _, start, boundary, end = heapq.heappop(merge_heap)
        if end_by_start.get(start) == boundary and end_by_start.get(boundary) == end:
            del end_by_start[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]

"""Pre-tokenisation: split texts into the words that a byte-level BPE encodes independently.

Word boundaries match ``SPLIT_PATTERN``. They depend only on the classes of adjacent characters, so
they are computed for a whole batch with vectorised array operations, which is several times faster
than running the regex.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex

from seepmeter.llm.batches import lengths_to_offsets, pack_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)", regex.DOTALL)
_WHITESPACE_CLASS = 1
# Appended after the last text so that the contraction lookahead never goes out of bounds.
_PADDING = "\0" * max(map(len, CONTRACTIONS))


def split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of UTF-8 words and the word count per text. Texts must not be null."""
    strings = texts.to_pylist()
    joined = "".join((*strings, _PADDING))
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    text_offsets = lengths_to_offsets([len(text) for text in strings])
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[text_offsets] = True

    word_starts = np.flatnonzero(_flag_word_starts(code_points, is_text_start))
    word_counts = np.diff(np.searchsorted(word_starts, text_offsets))
    utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
    character_offsets = np.flatnonzero((utf8_bytes & 0xC0) != 0x80)
    return pack_bytes(utf8_bytes, character_offsets[word_starts]), word_counts


def _flag_word_starts(code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    class_lookup = np.zeros(code_points.max() + 1, np.uint8)
    class_lookup[code_points] = 1
    for code_point in np.flatnonzero(class_lookup):
        class_lookup[code_point] = _CHAR_CLASS_PATTERN.match(chr(code_point)).lastindex
    classes = class_lookup[code_points]

    is_word_start = is_text_start.copy()
    is_word_start[1:] |= classes[1:] != classes[:-1]
    # Split off the last character of a whitespace run. If it is a space, it prefixes the next word.
    is_whitespace_end = (
        (classes[:-1] == _WHITESPACE_CLASS)
        & (classes[1:] != _WHITESPACE_CLASS)
        & ~is_text_start[1:]
    )
    is_word_start[:-1] |= is_whitespace_end
    is_word_start[1:] &= ~(is_whitespace_end & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            positions = positions[
                (code_points[positions + offset] == ord(letter))
                & ~is_text_start[positions + offset]
            ]
        is_word_start[positions + 1] = False
        is_word_start[positions + len(contraction)] = True
    return is_word_start

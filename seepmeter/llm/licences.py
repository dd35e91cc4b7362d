"""Detect licence notices using a positional index of rare words.

The first pass over the corpus computes the inverse document frequency (IDF) of every template word.
The rarest words of each key phrase are indexed as postings: (template, phrase, offset). The second
pass looks up those words in each document. Postings of a phrase that imply the same start position
form a candidate, which is verified word by word. A template matches when all its key phrases occur
near their expected offsets. The score increases with how many of its other words appear nearby.

Only word counts are shuffled, and the data sent to tasks is bounded by the size of the templates.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from seepmeter.llm.batches import map_text_batches
from seepmeter.llm.licence_templates import TEMPLATES, Template

POSTINGS_PER_PHRASE = 2
MAX_SHIFT_WORDS = 10

_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.list_(pa.string()),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
        "matches": pa.list_(
            pa.struct(
                {"label": pa.string(), "start": pa.int64(), "coverage": pa.float64()}
            )
        ),
    }
)


class _Phrase(NamedTuple):
    template: int
    offset: int
    words: tuple[bytes, ...]


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def scan_licences(
    docs_df: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return doc_id and the licences detected in the full text, with one row per input row.

    ``matches`` lists each match's label, the zero-based word position of its first key phrase, and
    its IDF-weighted template coverage. ``labels`` holds the sorted distinct labels, and ``score``
    is the maximum coverage. ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe
    the base template matches, and ``n_words`` is the total word count.

    If nothing matches, as with null or empty text, the lists are empty, the score is 0 and the
    positions are null. Overlapping matches are all counted. Duplicate rows are preserved, empty
    input produces empty output, and other columns are ignored.
    """
    index = LicenceIndex(templates, licence_word_idf(docs_df, templates))
    findings = map_text_batches(index.findings, _SCAN_RESULT_TYPE).alias("findings")
    return docs_df.select("doc_id", findings).select("doc_id", "findings.*")


def licence_word_idf(
    docs_df: DataFrame, templates: Sequence[Template]
) -> dict[bytes, float]:
    """Compute each template word's smoothed IDF over all documents. Values are always positive."""
    vocabulary = {
        word
        for template in templates
        for word in tokenize_words(template.text.encode())
    }

    def extract_terms(text: bytes) -> list[bytes]:
        """Return the text's distinct template words, plus an empty sentinel to count documents."""
        return [b"", *vocabulary.intersection(tokenize_words(text))]

    words_df = docs_df.select(
        explode(map_text_batches(extract_terms, pa.list_(pa.binary()))).alias("word")
    )
    doc_freq = Counter(
        {bytes(word): n for word, n in words_df.groupBy("word").count().collect()}
    )
    return {
        word: math.log((doc_freq[b""] + 1) / (doc_freq[word] + 1)) + 1
        for word in vocabulary
    }


class LicenceIndex:
    """A positional inverted index of the rarest words in each key phrase."""

    def __init__(
        self, templates: Sequence[Template], idf: Mapping[bytes, float]
    ) -> None:
        self._templates = list(templates)
        self._phrases = [
            _parse_key_phrases(i, template.text) for i, template in enumerate(templates)
        ]
        self._words = [tokenize_words(template.text.encode()) for template in templates]
        self._idf = dict(idf)
        self.postings: dict[bytes, list[tuple[_Phrase, int]]] = defaultdict(list)
        for phrase in (phrase for phrases in self._phrases for phrase in phrases):
            words_by_idf = sorted(
                enumerate(phrase.words), key=lambda pair: -idf[pair[1]]
            )
            for offset, word in words_by_idf[:POSTINGS_PER_PHRASE]:
                self.postings[word].append((phrase, offset))

    def findings(self, text: bytes) -> dict:
        """Return the :func:`scan_licences` result fields for a single text."""
        words = tokenize_words(text)
        matches = sorted(self.matches(words))
        base_matches = [
            (start, template.label) for start, template, _ in matches if template.base
        ]
        return {
            "n_words": len(words),
            "n_base": len(base_matches),
            "first_word": base_matches[0][0] if base_matches else None,
            "last_word": base_matches[-1][0] if base_matches else None,
            "base_labels": sorted({label for _, label in base_matches}),
            "labels": sorted({template.label for _, template, _ in matches}),
            "score": max((coverage for _, _, coverage in matches), default=0.0),
            "matches": [
                (template.label, start, coverage)
                for start, template, coverage in matches
            ],
        }

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, Template, float]]:
        """Yield (start of the first key phrase, template, coverage) for each match."""
        positions = self._verified_phrases(words)
        for template_id in {phrase.template for phrase in positions}:
            first, *rest = self._phrases[template_id]
            for start in positions.get(first, ()):
                origin = start - first.offset
                if all(
                    _occurs_near(positions.get(p, ()), origin + p.offset, start)
                    for p in rest
                ):
                    yield start, self._templates[template_id], self._coverage(
                        template_id, words, origin
                    )

    def _verified_phrases(self, words: list[bytes]) -> dict[_Phrase, list[int]]:
        """Return the sorted start positions of each key phrase found in the text."""
        indexed_words = self.postings.keys() & words
        if not indexed_words:
            return {}
        hit_counts = Counter(
            (phrase, position - offset)
            for position, word in enumerate(words)
            if word in indexed_words
            for phrase, offset in self.postings[word]
            if position >= offset
        )
        positions = defaultdict(list)
        for (phrase, start), hit_count in hit_counts.items():
            is_candidate = hit_count == min(POSTINGS_PER_PHRASE, len(phrase.words))
            if (
                is_candidate
                and tuple(words[start : start + len(phrase.words)]) == phrase.words
            ):
                positions[phrase].append(start)
        return {phrase: sorted(starts) for phrase, starts in positions.items()}

    def _coverage(self, template_id: int, words: list[bytes], origin: int) -> float:
        """Return the IDF-weighted fraction of a template's words found near its expected span."""
        template_words = self._words[template_id]
        start = origin - MAX_SHIFT_WORDS
        end = origin + len(template_words) + MAX_SHIFT_WORDS
        window_words = set(words[max(start, 0) : end])
        matched_idf = sum(
            self._idf[word] for word in template_words if word in window_words
        )
        return matched_idf / sum(self._idf[word] for word in template_words)


def _parse_key_phrases(template_id: int, text: str) -> list[_Phrase]:
    phrases, offset = [], 0
    for i, segment in enumerate(re.split(r"[{}]", text)):
        words = tuple(tokenize_words(segment.encode()))
        if i % 2 and words:
            phrases.append(_Phrase(template_id, offset, words))
        offset += len(words)
    if not phrases:
        raise ValueError(f"a template needs a key phrase in braces: {text!r}")
    return phrases


def _occurs_near(starts: Sequence[int], expected: int, after: int) -> bool:
    idx = bisect_left(starts, max(expected - MAX_SHIFT_WORDS, after + 1))
    return idx < len(starts) and starts[idx] <= expected + MAX_SHIFT_WORDS

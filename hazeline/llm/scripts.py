"""Tokenize text into words (runs of letters in a single Unicode script) and extract their character n-grams."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from hazeline.llm.batches import (
    binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    run_starts,
    splitmix64_mix,
)

# Scripts with their own code. Letters from all remaining scripts map to OTHER_SCRIPT.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu"
    " Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Mongolian Hiragana Katakana Han"
).split()
NO_LETTER, MARK, OTHER_SCRIPT, FIRST_SCRIPT = range(4)
N_SCRIPT_CODES = FIRST_SCRIPT + len(SCRIPTS)


@cache
def script_table() -> np.ndarray:
    """Build a lookup table from code point to script code, using the ranges in the Unicode database."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    patterns = {MARK: r"\p{M}", OTHER_SCRIPT: r"\p{L}"}
    patterns |= {
        code: rf"[\p{{Script={name}}}&&\p{{L}}]"
        for code, name in enumerate(SCRIPTS, FIRST_SCRIPT)
    }
    table = np.full(len(characters), NO_LETTER, np.uint8)
    for code, pattern in patterns.items():
        for script_range in regex.finditer(f"{pattern}+", characters, regex.VERSION1):
            table[script_range.start() : script_range.end()] = code
    return table


@dataclass(frozen=True)
class PackedVocabulary:
    """Distinct words packed into one space-delimited array of code points, with a leading and a trailing space."""

    points: np.ndarray
    spaces: np.ndarray

    def __len__(self) -> int:
        return len(self.spaces) - 1

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of each n-gram of ``length`` characters. Words include surrounding spaces."""
        count = max(len(self.points) - max(length - 1, 1), 0)
        hashes = np.full(count, length, np.uint64)
        for offset in range(length):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15)
                + self.points[offset : offset + count]
            )
        word_indices = self._owners()[:count]
        is_within_word = (
            np.arange(count) + (length - 1) <= self.spaces[1:][word_indices]
        )
        return word_indices[is_within_word], splitmix64_mix(hashes[is_within_word])

    def hashes(self) -> np.ndarray:
        """Return the hash of each whole word."""
        offsets_in_word = np.arange(len(self.points) - 1) - self.spaces[self._owners()]
        return np.add.reduceat(
            splitmix64_mix(offsets_in_word.astype(np.uint64) << 32 | self.points[:-1]),
            self.spaces[:-1],
        )

    def _owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.spaces))


@dataclass(frozen=True)
class TokenizedWords:
    """The lowercased words of a batch of texts, in reading order.

    For each word, ``text`` is the index of its source text, ``start`` and ``end`` are code point offsets into that
    text, ``script`` is its script code, and ``spelling`` is its index in the ``spellings`` vocabulary.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    spelling: np.ndarray
    spellings: PackedVocabulary


def tokenize_words(texts: pa.Array, script_lookup: np.ndarray) -> TokenizedWords:
    """Split texts into words using ``script_table()``. Combining marks inherit the preceding letter's script."""
    lowercase_texts = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer(
        " ".join([*lowercase_texts, ""]).encode("utf-32-le"), np.uint32
    )
    text_starts = lengths_to_offsets(
        np.fromiter(map(len, lowercase_texts), np.int64) + 1
    )
    script_codes = script_lookup[code_points]
    if (is_mark := script_codes == MARK).any():
        script_codes = script_codes[
            np.maximum.accumulate(np.where(is_mark, -1, np.arange(len(script_codes))))
        ]

    bounds = np.append(run_starts(script_codes), len(script_codes))
    word_runs = np.flatnonzero(script_codes[bounds[:-1]] != NO_LETTER)
    start = bounds[word_runs]
    end = bounds[word_runs + 1]
    encoded = (
        binary_array(bounds * code_points.itemsize, code_points)
        .take(word_runs)
        .dictionary_encode()
    )
    byte_offsets, data = unpack_binary_array(encoded.dictionary)
    offsets = byte_offsets // code_points.itemsize
    vocabulary = PackedVocabulary(
        np.insert(data.view(np.uint32), offsets, ord(" ")),
        offsets + np.arange(len(offsets)),
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, text_starts))
    )
    base_offsets = text_starts[text_indices]
    return TokenizedWords(
        text_indices,
        start - base_offsets,
        end - base_offsets,
        script_codes[start],
        encoded.indices.to_numpy(),
        vocabulary,
    )

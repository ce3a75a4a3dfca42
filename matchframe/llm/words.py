"""Vectorised word tokenization for batches of texts."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from matchframe.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)

ASCII_SPACE = " \t\n\x0b\x0c\r"

_N_CODE_POINTS = sys.maxunicode + 1
_ENCODING = "utf-32-le"


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts, dictionary-encoded against a per-batch vocabulary."""

    points: np.ndarray
    """The code points of the texts, each text followed by one space."""
    text_offsets: np.ndarray
    """The start offset of each text in ``points``."""
    starts: np.ndarray
    ends: np.ndarray
    """The start and end offsets of each word in ``points``."""
    offsets: np.ndarray
    """The offset of each text's first word in ``codes``."""
    codes: np.ndarray
    vocabulary: pa.LargeBinaryArray
    """The distinct words after case folding, in UTF-32."""

    def spellings(self) -> list[str]:
        """Return the vocabulary as strings."""
        offsets, code_points = self.vocabulary_points()
        joined = code_points.tobytes().decode(_ENCODING)
        bounds = offsets.tolist()
        return [joined[start:end] for start, end in pairwise(bounds)]

    def vocabulary_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary as offsets and a flat array of code points."""
        _, offsets, data = self.vocabulary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(self.vocabulary) + 1) // 4
        return offsets, np.frombuffer(data, np.uint32, offsets[-1])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return word_hashes[self.codes]

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, word code, count) for each text's distinct words, ordered by text."""
        vocab_size = max(1, len(self.vocabulary))
        pairs, counts = np.unique(
            offsets_to_segment_ids(self.offsets) * vocab_size + self.codes,
            return_counts=True,
        )
        return *np.divmod(pairs, vocab_size), counts


def split_words(
    texts: pa.Array, char_classes: np.ndarray, case_folding: np.ndarray
) -> TokenizedBatch:
    """Tokenize texts into words: maximal runs of code points of the same non-zero class.

    ``char_classes`` and ``case_folding`` are lookup tables by code point; a space must be class 0.
    """
    strings = [text or "" for text in texts.to_numpy(zero_copy_only=False)]
    text_offsets = lengths_to_offsets([len(text) + 1 for text in strings])
    code_points = np.frombuffer(" ".join([*strings, ""]).encode(_ENCODING), np.uint32)
    class_ids = char_classes[code_points]
    boundaries = np.flatnonzero(np.diff(class_ids, prepend=np.uint8(0)) != 0)
    word_run_indices = np.flatnonzero(class_ids[boundaries])
    starts = boundaries[word_run_indices]
    ends = boundaries[word_run_indices + 1]
    runs = to_binary_array(
        np.append(boundaries, len(code_points)), case_folding[code_points]
    )
    encoded = runs.take(word_run_indices).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    codes = encoded.indices.to_numpy()
    return TokenizedBatch(
        code_points, text_offsets, starts, ends, offsets, codes, encoded.dictionary
    )


def split_on_whitespace(texts: pa.Array) -> TokenizedBatch:
    """Tokenize on ASCII whitespace, lower-casing only A-Z."""
    return split_words(
        texts, _build_non_whitespace_table(), _build_ascii_lowercase_table()
    )


def compute_shingle_sets(
    offsets: np.ndarray, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return per-text offsets and each text's sorted, distinct 64-bit shingle hashes.

    A shingle is ``width`` consecutive words. A shorter non-empty text forms a single shingle.
    """
    lengths = np.diff(offsets)
    text_ids = offsets_to_segment_ids(offsets)
    positions = np.arange(len(text_ids)) + text_ids * (width - 1)
    padded = np.zeros(len(text_ids) + (len(lengths) + 1) * (width - 1), np.uint64)
    padded[positions] = hashes
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for step in range(width):
        window_hashes ^= padded[step : step + len(window_hashes)]
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes ^= window_hashes >> np.uint64(32)
    counts = np.where(lengths > 0, np.maximum(1, lengths - width + 1), 0)
    is_shingle_start = np.arange(len(text_ids)) < (offsets[:-1] + counts)[text_ids]
    shingles = window_hashes[positions[is_shingle_start]]
    bounds = lengths_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[bounds[:-1][counts > 0]] = True
    return (
        lengths_to_offsets(segment_sums(is_first, bounds, np.int64)),
        shingles[is_first],
    )


@cache
def in_categories(*prefixes: str) -> np.ndarray:
    """Return a code point table with 1 where the Unicode category starts with any of ``prefixes``."""
    masks = [
        np.char.startswith(_build_unicode_category_table(), prefix.encode())
        for prefix in prefixes
    ]
    return np.any(masks, axis=0).astype(np.uint8)


@cache
def lower_case() -> np.ndarray:
    """Return a lookup table mapping each code point to its lower-case form."""
    table = np.arange(_N_CODE_POINTS, dtype=np.uint32)
    uppercase = np.flatnonzero(in_categories("Lu", "Lt"))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table


@cache
def _build_unicode_category_table() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(_N_CODE_POINTS)))
    return np.fromiter(categories, "S2", _N_CODE_POINTS)


@cache
def _build_non_whitespace_table() -> np.ndarray:
    table = np.ones(_N_CODE_POINTS, np.uint8)
    table[list(ASCII_SPACE.encode())] = 0
    return table


@cache
def _build_ascii_lowercase_table() -> np.ndarray:
    table = np.arange(_N_CODE_POINTS, dtype=np.uint32)
    table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    return table

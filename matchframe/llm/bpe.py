"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence matches the output of standard BPE if and only if every adjacent pair is
*compatible*: encoding the pair in isolation yields the same two tokens. The encoder therefore takes
the longest Aho-Corasick match at each position and backtracks to shorter tokens until adjacent
tokens are compatible. Dead-end positions are never revisited, so encoding runs in linear time.
"""

import json
import math
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from matchframe.llm import batches
from matchframe.llm.frames import text_or_empty

# Byte-level pre-tokenization pattern. Tokens never cross a piece boundary.
PIECE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and numbers added after Unicode 16. The ``regex`` module recognizes them, but the
# ``tokenizers`` library treats them as punctuation when splitting text.
RECENT_UNICODE_RANGES = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Cache limits per Python worker, for encoded pieces and token-pair compatibility checks.
PIECE_CACHE_SIZE = 400_000
MAX_CACHED_PIECE_CHARS = 32
PAIR_CACHE_SIZE = 2**18

TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 2**20
_BEYOND_CYRILLIC = re.compile(r"[^\x00-\u052F]")


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer: token bytes by id, merges in rank order, and special tokens."""

    tokens: tuple[bytes, ...]
    merges: tuple[tuple[int, int, int], ...]
    """The (left, right, merged) token ids of each merge."""
    special_tokens: dict[str, int]

    @classmethod
    def load(cls, path: str) -> "Tokenizer":
        """Load a ``tokenizers`` JSON file, rejecting unsupported options that affect token ids."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _printable_to_byte()
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = {
            token_id: bytes(map(char_to_byte.get, name))
            for name, token_id in vocab.items()
        }
        tokens |= {token_id: name.encode() for name, token_id in special_tokens.items()}
        merges = config["model"]["merges"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        return cls(
            tokens=tuple(
                tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)
            ),
            merges=tuple(
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in pairs
            ),
            special_tokens=special_tokens,
        )

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and a flat array of token ids. Special tokens map to their id."""
        packed = [self._encoder.encode(text) for text in texts]
        offsets = batches.lengths_to_offsets(
            [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in packed]
        )
        return offsets, np.frombuffer(b"".join(packed), TOKEN_ID_DTYPE)

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> list[str]:
        """Decode id sequences to text, skipping unknown ids. Invalid UTF-8 becomes U+FFFD."""
        token_offsets, token_bytes = self._offset_table
        ids = np.where((ids >= 0) & (ids < len(self.tokens)), ids, len(self.tokens))
        lengths = np.diff(token_offsets)[ids]
        text_bytes = token_bytes[batches.concat_ranges(token_offsets[ids], lengths)]
        texts = batches.to_binary_array(
            batches.lengths_to_offsets(lengths)[offsets], text_bytes
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def forget(self) -> None:
        """Clear the encoder's piece and pair caches."""
        if "_encoder" in vars(self):
            self._encoder.forget()

    def __reduce__(self) -> tuple:
        """Pickle only the vocabulary; each worker builds its own automaton and lookup tables."""
        return type(self), (self.tokens, self.merges, self.special_tokens)

    @cached_property
    def _encoder(self) -> "_BacktrackingEncoder":
        return _BacktrackingEncoder(self)

    @cached_property
    def _offset_table(self) -> tuple[np.ndarray, np.ndarray]:
        offsets = batches.lengths_to_offsets([*map(len, self.tokens), 0])
        return offsets, np.frombuffer(b"".join(self.tokens), np.uint8)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode (``doc_id``, ``text``) rows to ``n_tokens`` and ``ids``. Null text has no tokens."""

    def build_columns(_: Tokenizer, offsets: np.ndarray, ids: np.ndarray) -> list:
        return [batches.to_list_array(offsets, ids)]

    return _encode_with_columns(docs, tokenizer, build_columns, "ids array<int>")


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode (``doc_id``, ``ids``) rows to ``text``. Null ids and lists decode to empty strings."""
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(id_lists: pa.ListArray) -> list:
        offsets, ids = batches.unpack_list_array(id_lists)
        return [tokenizer_bc.value.decode(offsets, ids.fill_null(-1).to_numpy())]

    return batches.map_column(
        encoded_df.select("doc_id", "ids"), "ids", decode_batch, "text string"
    )


def round_trip_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode documents in a single pass.

    Returns ``doc_id``, ``n_tokens``, ``packed_ids`` and ``decoded``. The ids are packed as
    little-endian unsigned 32-bit integers, the format used in training shards.
    """

    def build_columns(
        worker_tokenizer: Tokenizer, offsets: np.ndarray, ids: np.ndarray
    ) -> list:
        return [
            batches.to_binary_array(offsets, ids),
            worker_tokenizer.decode(offsets, ids),
        ]

    return _encode_with_columns(
        docs, tokenizer, build_columns, "packed_ids binary, decoded string"
    )


class _BacktrackingEncoder(dict):
    """Maps pre-tokenized pieces to packed token ids, caching the results for short pieces."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        special_tokens = tokenizer.special_tokens
        self._special = {
            name: _pack_ids([token_id]) for name, token_id in special_tokens.items()
        }
        special_pattern = "|".join(
            map(regex.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._split_special = regex.compile(f"({special_pattern or '(?!)'})").split
        self._find_pieces = regex.compile(PIECE_PATTERN).findall
        spans = [
            [int(bound, 16) for bound in span.split("-")]
            for span in RECENT_UNICODE_RANGES.split()
        ]
        self._as_punctuation = {
            n: "!" for span in spans for n in range(span[0], span[-1] + 1)
        }
        self._lengths = [len(token) for token in tokenizer.tokens]
        self._merge_ranks = {
            merge[:2]: rank for rank, merge in enumerate(tokenizer.merges)
        }
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

        # Record the merge that produces each token as (rank, left, right). Skip unreachable
        # tokens, whose own bytes do not merge into them.
        byte_token_ids = {
            token_id for token_id, length in enumerate(self._lengths) if length == 1
        }
        self._origins = dict.fromkeys(
            byte_token_ids - set(special_tokens.values()), (-1, -1, -1)
        )
        for rank, (left, right, merged) in enumerate(tokenizer.merges):
            if {left, right} <= self._origins.keys() and self._stay_apart(
                left, right, rank
            ):
                self._origins.setdefault(merged, (rank, left, right))

        vocab = {tokenizer.tokens[token_id]: token_id for token_id in self._origins}
        self._shorter = {}
        self._automaton = ahocorasick.Automaton()
        for token, token_id in vocab.items():
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._shorter[token_id] = next(
                (vocab[p] for p in prefixes if p in vocab), None
            )
            self._automaton.add_word(token[::-1].decode("latin-1"), token_id)
        self._automaton.make_automaton()

    def encode(self, text: str) -> bytes:
        """Encode a full text to packed token ids."""
        parts = self._split_special(text)
        parts[1::2] = [self._special[name] for name in parts[1::2]]
        parts[::2] = [
            b"".join(map(self.__getitem__, self._pieces(part))) for part in parts[::2]
        ]
        return b"".join(parts)

    def forget(self) -> None:
        """Clear the piece and pair caches."""
        self.clear()
        self._compatible.cache_clear()

    def __missing__(self, piece: str) -> bytes:
        packed = _pack_ids(self._backtrack(piece.encode()))
        if len(piece) <= MAX_CACHED_PIECE_CHARS:
            if len(self) >= PIECE_CACHE_SIZE:
                self.clear()
            self[piece] = packed
        return packed

    def _pieces(self, text: str) -> list[str]:
        if self._as_punctuation.keys().isdisjoint(
            map(ord, _BEYOND_CYRILLIC.findall(text))
        ):
            return self._find_pieces(text)
        lengths = map(len, self._find_pieces(text.translate(self._as_punctuation)))
        return [
            text[start:end] for start, end in pairwise(accumulate(lengths, initial=0))
        ]

    def _backtrack(self, piece: bytes) -> list[int]:
        size = len(piece)
        lengths = self._lengths
        longest_prefix = self._shorter
        # In the reversed input, the first match ending at a position is the longest token that
        # starts there in the original.
        longest_match = [None] * (size + 1)
        for end, token in self._automaton.iter(piece[::-1].decode("latin-1")):
            if longest_match[size - 1 - end] is None:
                longest_match[size - 1 - end] = token

        ids = []
        dead_ends = set()
        pos = 0
        token = longest_match[0]
        while pos < size:
            if token is None:
                dead_ends.add(pos)
                prev_token = ids.pop()
                pos = pos - lengths[prev_token]
                token = longest_prefix[prev_token]
            elif pos + lengths[token] in dead_ends or (
                ids and not self._compatible(ids[-1], token)
            ):
                token = longest_prefix[token]
            else:
                ids.append(token)
                pos += lengths[token]
                token = longest_match[pos]
        return ids

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary of the tokens.

        Undoes both tokens' merges in reverse order. On equal ranks, BPE applies the leftmost first.
        """
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def _pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def _encode_with_columns(
    docs: DataFrame,
    tokenizer: Tokenizer,
    build_columns: Callable[[Tokenizer, np.ndarray, np.ndarray], list],
    extra_schema: str,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``extra_schema`` columns built from offsets and ids."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> list:
        offsets, ids = tokenizer_bc.value.encode(texts.to_pylist())
        return [np.diff(offsets), *build_columns(tokenizer_bc.value, offsets, ids)]

    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    schema = f"n_tokens long, {extra_schema}"
    return batches.map_column(
        texts_df,
        "text",
        encode_batch,
        schema,
        _SLICE_BYTES,
        finish=lambda: tokenizer_bc.value.forget(),
    )


def _printable_to_byte() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Vocabulary files store printable Latin-1 bytes as themselves and the rest from U+0100 upward.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(unprintable)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        or not _printable_to_byte().keys() <= model["vocab"].keys()
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers with all 256 bytes are supported"
        )

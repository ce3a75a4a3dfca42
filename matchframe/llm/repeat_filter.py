"""A distributed pair of Bloom filters that track hashes seen once and hashes seen twice.

Both are blocked Bloom filters: all bits for a hash are in one 64-bit word. Partial pairs merge as
``once = once_a | once_b`` and ``twice = twice_a | twice_b | (once_a & once_b)``, in any order, so a
hash that occurs twice anywhere always has all its bits set in the twice-seen filter.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, broadcast, expr, lit, pmod

from matchframe.llm.batches import to_list_array, map_batches
from matchframe.llm.frames import MAX_BROADCAST_ROWS, stored
from matchframe.session import shuffle_partitions

HASHES_PER_WORD = 2
BITS_PER_HASH = 4
MAX_SHARD_WORDS = 2**19

_FILTER_COLUMNS = ("word", "once", "twice")


@dataclass(frozen=True)
class RepeatFilter:
    """The twice-seen filter, stored as a table of the words with enough bits set to match a hash."""

    n_words: int
    twice_seen: DataFrame
    is_broadcast: bool

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``hash`` may be a duplicate. There are no false negatives."""
        filter_words = (
            broadcast(self.twice_seen) if self.is_broadcast else self.twice_seen
        )
        probes = df.select("*", *_hash_to_word_and_mask(self.n_words))
        all_bits_set = (
            filter_words["twice"].bitwiseAND(probes["once"]) == probes["once"]
        )
        candidates = probes.join(
            filter_words,
            (probes["word"] == filter_words["word"]) & all_bits_set,
            "left_semi",
        )
        return candidates.drop("word", "once")


def build_repeat_filter(
    hashes: DataFrame, expected_rows: int, max_broadcast_words: int = MAX_BROADCAST_ROWS
) -> RepeatFilter:
    """Build the filters from the ``hash`` column, sized for ``expected_rows`` rows.

    Tasks build partial filters and shuffle only their non-zero words, packed by filter shard.
    The once-seen filter stays sharded, so its size is not limited by any single machine.
    """
    n_words = max(1, expected_rows // HASHES_PER_WORD)
    words_per_shard = min(
        MAX_SHARD_WORDS, math.ceil(n_words / shuffle_partitions(hashes.sparkSession))
    )

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = batch["once"].to_numpy()
            columns = _merge_filter_words(
                batch["word"].to_numpy(), masks, np.zeros_like(masks)
            )
            shards, starts = np.unique(columns[0] // words_per_shard, return_index=True)
            offsets = np.append(starts, len(columns[0]))
            packed = [to_list_array(offsets, column) for column in columns]
            yield pa.record_batch([shards, *packed], names=["shard", *_FILTER_COLUMNS])

    def merge_shard(partials: pa.Table) -> pa.Table:
        columns = [
            partials[name].combine_chunks().flatten().to_numpy()
            for name in _FILTER_COLUMNS
        ]
        word_indices, _, twice = _merge_filter_words(*columns)
        return pa.table({"word": word_indices, "twice": twice})

    partial_schema = "shard long, word array<long>, once array<long>, twice array<long>"
    partials = map_batches(
        hashes.select(*_hash_to_word_and_mask(n_words)),
        build_partial_filters,
        partial_schema,
    )
    merged = partials.groupBy("shard").applyInArrow(
        merge_shard, "word long, twice long"
    )
    twice_seen = stored(
        merged.filter(bit_count("twice") >= BITS_PER_HASH), "twice-seen"
    )
    return RepeatFilter(n_words, twice_seen, twice_seen.count() <= max_broadcast_words)


def _hash_to_word_and_mask(n_words: int) -> tuple[Column, Column]:
    """Return the word index and bit mask for the ``hash`` column, with one bit set per lane."""
    lane_width = 64 // BITS_PER_HASH
    bit_positions = [
        f"{k * lane_width} + pmod(hash(hash, {k}), {lane_width})"
        for k in range(BITS_PER_HASH)
    ]
    mask = reduce(
        operator.add, [expr(f"shiftleft(1L, {position})") for position in bit_positions]
    )
    return pmod("hash", lit(n_words)).alias("word"), mask.alias("once")


def _merge_filter_words(
    word_indices: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge entries with the same word index, using a segmented scan with a doubling stride."""
    order = np.argsort(word_indices)
    word_indices = word_indices[order]
    once = once[order]
    twice = twice[order]
    stride = 1
    while len(left := np.flatnonzero(word_indices[stride:] == word_indices[:-stride])):
        right = left + stride
        twice[right] |= twice[left] | (once[right] & once[left])
        once[right] |= once[left]
        stride *= 2
    is_segment_end = np.diff(word_indices, append=-1) != 0
    return word_indices[is_segment_end], once[is_segment_end], twice[is_segment_end]

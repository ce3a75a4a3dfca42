"""Word shingles for a corpus: shingle counts, sets, and counts of shingles unique to a document."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchframe.llm.batches import (
    to_binary_array,
    to_list_array,
    map_batches,
    map_column,
    lengths_to_offsets,
    slice_batches,
)
from matchframe.llm.words import compute_shingle_sets, split_on_whitespace

SHINGLES_PER_SHARD = 2_500_000
MIN_SHARDS = 64
# Maximum number of buckets per batch slice, so that each packed row holds many shingles.
FAN_OUT = 4096

_CONTENTS = {"shards": np.uint32, "marks": np.uint32, "holders": np.int64}
_PARCEL_SCHEMA = "address long, shards binary, marks binary, holders binary"


def with_shingle_counts(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, its number of distinct shingles."""
    return map_column(
        texts,
        "text",
        lambda batch: [np.diff(_compute_shingle_sets(batch, width)[0])],
        "n_shingles long",
    )


def with_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with its sorted ``shingles`` and their binary encoding, ``packed``."""

    def compute_batch(batch: pa.Array) -> list[pa.Array]:
        shingle_sets = _compute_shingle_sets(batch, width)
        return [to_list_array(*shingle_sets), to_binary_array(*shingle_sets)]

    return map_column(
        texts, "text", compute_batch, "shingles array<long>, packed binary"
    )


def count_unshared_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return partial counts (``holder``, ``private``) of the shingles that no other row has.

    Only a four-byte fingerprint of each shingle is shuffled, bucketed by shard. With more than
    :data:`FAN_OUT` shards, the shuffle runs in multiple stages. Each batch slice emits at most two
    copies of a fingerprint per shard, to limit skew from common shingles. Colliding fingerprints
    count as shared, so the summed count is a lower bound. It does not depend on row batching.
    """
    n_shards = max(MIN_SHARDS, math.ceil(total_shingles / SHINGLES_PER_SHARD))
    bucket_widths = [1]
    while bucket_widths[0] * FAN_OUT < n_shards:
        bucket_widths.insert(0, bucket_widths[0] * FAN_OUT)

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            offsets, shingles = _compute_shingle_sets(batch["text"], width)
            row_ids = np.repeat(batch["holder"].to_numpy(), np.diff(offsets))
            shards = (shingles >> 32) % n_shards
            fingerprints = shingles.astype(np.uint32)
            keep_mask = ~_is_third_or_later(shards << 32 | fingerprints)
            yield _pack_shards(
                bucket_widths[0],
                shards[keep_mask],
                fingerprints[keep_mask],
                row_ids[keep_mask],
            )

    def split_buckets(
        bucket_width: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "marks"):
            yield _pack_shards(
                bucket_width, *[_unpack_shard_column(batch, name) for name in _CONTENTS]
            )

    def count_unshared(shard: pa.Table) -> pa.Table:
        fingerprints = _unpack_shard_column(shard, "marks")
        row_ids = _unpack_shard_column(shard, "holders")
        order = np.argsort(fingerprints)
        is_boundary = np.concatenate(
            [[True], np.diff(fingerprints[order]) != 0, [True]]
        )
        unique_ids, counts = np.unique(
            row_ids[order[is_boundary[:-1] & is_boundary[1:]]], return_counts=True
        )
        return pa.table({"holder": unique_ids, "private": counts})

    buckets = map_batches(texts, bucket_shingles, _PARCEL_SCHEMA)
    for bucket_width in bucket_widths[1:]:
        rebalanced = buckets.hint("rebalance", "address").sortWithinPartitions(
            "address"
        )
        buckets = map_batches(
            rebalanced, partial(split_buckets, bucket_width), _PARCEL_SCHEMA
        )
    by_shard = buckets.drop("shards").groupBy("address")
    return by_shard.applyInArrow(count_unshared, "holder long, private long")


def _pack_shards(bucket_width: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack shards, fingerprints and row ids into one row per ``bucket_width`` consecutive shards."""
    bucket_ids = columns[0] // bucket_width
    bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(bucket_ids, kind="stable")
    unique_ids, sizes = np.unique(bucket_ids, return_counts=True)
    packed = [
        to_binary_array(lengths_to_offsets(sizes), values[order].astype(dtype)).cast(
            pa.binary()
        )
        for values, dtype in zip(columns, _CONTENTS.values(), strict=True)
    ]
    return pa.record_batch(
        [unique_ids.astype(np.int64), *packed], names=["address", *_CONTENTS]
    )


def _unpack_shard_column(buckets: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(buckets[name].to_pylist()), _CONTENTS[name])


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_whitespace(texts)
    offsets, shingles = compute_shingle_sets(words.offsets, words.hashes(), width)
    return offsets, shingles.view(np.int64)


def _is_third_or_later(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    mask = np.zeros(len(keys), bool)
    mask[order[2:][sorted_keys[2:] == sorted_keys[:-2]]] = True
    return mask

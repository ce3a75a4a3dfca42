"""Parse formatted conversations and compute digests to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from matchframe.llm import chat
from matchframe.llm.batches import map_batches, slice_batches
from matchframe.llm.frames import stored

_DIGESTS_PER_BATCH = 10_000


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Compute one digest row per conversation from the formatted segments.

    ``segments`` is the output of :func:`~matchframe.llm.chat.format_conversations`.
    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, and
    ``loss_sha256`` hashes the unescaped text under the loss mask. ``n_turns``, ``loss_chars`` and
    ``formatted_chars`` are totals. Spark's ``sha2`` needs the full text in a single value, so
    multi-segment conversations are hashed incrementally instead, one segment at a time.
    """
    formatted = col("formatted")
    newline = lit("\n")
    parsed_df = segments.withColumns(
        {
            "turns": chat.parse_turns(formatted),
            "loss": chat.extract_loss_text(formatted, col("loss_spans")),
            "formatted_chars": length(formatted).cast("long"),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    digest = struct(
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    # Materialize text only for multi-segment conversations, which need a second pass.
    is_single_segment = (col("segment") == 0) & col("is_last")
    segment_data = when(
        ~is_single_segment, struct("segment", "formatted", "loss")
    ).alias("part")
    full_digest = when(is_single_segment, digest).alias("whole")
    staged_df = stored(
        parsed_df.select("conv_id", full_digest, segment_data), "chat-digests"
    )
    digests_df = staged_df.where(isnotnull("whole")).select("conv_id", "whole.*")
    multi_segment_df = staged_df.where(isnotnull("part")).select("conv_id", "part.*")
    if multi_segment_df.isEmpty():
        return digests_df

    schema = to_arrow_schema(digests_df.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "formatted")
            for row in batch.to_pylist()
        )
        digests = (
            (key, *_digest_conversation(group))
            for key, group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)

    sorted_df = multi_segment_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    with_turns_df = sorted_df.withColumn("turns", chat.parse_turns(formatted))
    return digests_df.union(
        map_batches(with_turns_df, digest_partition, digests_df.schema)
    )


def _digest_conversation(segments: Iterator[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    role = None
    n_turns = loss_chars = formatted_chars = 0
    for segment in segments:
        for turn in segment["turns"]:
            role = role if turn["role"] is None else turn["role"]
            turns_hash.update(f"{role}\n{turn['text']}\n".encode())
        loss_hash.update(segment["loss"].encode())
        n_turns += len(segment["turns"])
        loss_chars += len(segment["loss"])
        formatted_chars += len(segment["formatted"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )

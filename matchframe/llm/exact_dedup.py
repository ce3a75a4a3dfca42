"""Exact deduplication by content-defined chunking, using only Spark expressions.

Each text is split at content-defined boundaries and each chunk gets a short identifier. Two texts
are equal when their signatures (ordered lists of identifiers) match. Chunks are shuffled once,
after map-side deduplication, to detect fingerprint collisions. Whole documents are never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    get,
    isnull,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from matchframe.llm.frames import (
    broadcast_if_small,
    stored,
    text_or_empty,
    with_group_totals,
)
from matchframe.operators.keyed import first_per_key

# A piece ends at a sentence terminator, or after 256 code points if there is none.
PIECE_PATTERN = r"[^.!?。]{1,256}[.!?。]?|[.!?。]"
PIECES_PER_CHUNK = 16
MAX_CHUNK_FACTOR = 8


def without_spaces(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return regexp_replace(replace(text, lit(" ")), r"[\x09-\x0D]+", "")


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_spaces,
    pieces_per_chunk: int = PIECES_PER_CHUNK,
    fingerprint: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Group (``doc_id``, ``text``) rows by normalised text and flag the row to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the normalised
    text) and ``n_chunks`` for each input row. The longest original text is kept, with ties broken
    by smallest id, nulls last. Null, empty and blank texts are equal. Identical rows count as
    separate duplicates, so exactly one row per group is ``kept``. The result is exact for any
    ``fingerprint`` function.
    """
    chunks = split_into_chunks(docs, normalize, pieces_per_chunk)
    signatures = stored(_build_chunk_signatures(chunks, fingerprint), "recipes")
    sort_key = struct(-col("n_chars"), isnull("doc_id"), "doc_id")
    aggregations = {"group_size": (F.sum, col("repeats")), "keeper": (F.min, sort_key)}
    grouped = with_group_totals(signatures, "recipe", "doc_id", aggregations)
    exploded = grouped.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    return exploded.select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((sort_key == col("keeper")) & (col("repeat") == 1)).alias("kept"),
        "text_sha256",
        size("recipe").alias("n_chunks"),
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = without_spaces
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row that :func:`find_exact_duplicates` selects."""
    duplicates = find_exact_duplicates(docs, normalize).filter(col("group_size") > 1)
    by_key = duplicates.groupBy(struct("doc_id", "text_sha256").alias("copy"))
    dup_keys = broadcast_if_small(
        stored(by_key.agg(F.max("kept").alias("kept")), "copies")
    )
    digest = sha2(normalize(text_or_empty()), 256).alias("text_sha256")
    keyed = docs.select(
        struct("doc_id", digest).alias("copy"), struct("*").alias("row")
    )
    # Several rows may share the kept row's id and text, so a tie-breaker is needed.
    sort_key = struct(-length(text_or_empty("row.text")), col("row").cast("string"))
    candidates = (
        keyed.join(dup_keys, "copy").filter("kept").withColumn("precedence", sort_key)
    )
    deduped = first_per_key(candidates, ["copy"], ["precedence"])
    return (
        keyed.join(dup_keys, "copy", "left_anti")
        .select("row.*")
        .union(deduped.select("row.*"))
    )


def split_into_chunks(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_spaces,
    pieces_per_chunk: int = PIECES_PER_CHUNK,
) -> DataFrame:
    """Split each normalised text into content-defined chunks, one row per chunk.

    Returns ``doc_id``, ``n_chars``, ``text_sha256``, ``position`` and ``chunk``. A chunk ends after
    a piece whose hash is divisible by ``pieces_per_chunk``, so an edit affects only nearby chunks.
    An empty text yields one empty chunk.
    """
    pieces = col("pieces")
    boundaries = col("cuts")
    max_len = MAX_CHUNK_FACTOR * pieces_per_chunk

    def get_boundary(piece: Column, index: Column) -> Column:
        is_boundary = pmod(xxhash64(piece), lit(pieces_per_chunk)) == 0
        return when(is_boundary | (index == size(pieces) - 1), index + 1)

    def build_chunks(end: Column, index: Column) -> Column:
        start = coalesce(get(boundaries, index - 1), lit(0)) + 1
        return transform(
            sequence(start, end, lit(max_len)),
            lambda i: array_join(
                F.slice(pieces, i, least(end - i + 1, lit(max_len))), ""
            ),
        )

    text = text_or_empty()
    return (
        docs.select(
            "doc_id", length(text).alias("n_chars"), normalize(text).alias("normal")
        )
        .select(
            "doc_id",
            "n_chars",
            sha2("normal", 256).alias("text_sha256"),
            regexp_extract_all("normal", lit(rf"{PIECE_PATTERN}|\A\z"), 0).alias(
                "pieces"
            ),
        )
        .withColumn("cuts", array_compact(transform(pieces, get_boundary)))
        .select(
            "doc_id",
            "n_chars",
            "text_sha256",
            posexplode(flatten(transform(boundaries, build_chunks))).alias(
                "position", "chunk"
            ),
        )
    )


def _build_chunk_signatures(
    chunks: DataFrame, fingerprint: Callable[[Column], Column]
) -> DataFrame:
    """Return each distinct row's signature (``recipe``) and occurrence count (``repeats``).

    The signature is the ordered list of chunk identifiers. A chunk is identified by its fingerprint
    unless that collides with a different chunk's. In that rare case the identifier also includes
    the chunk text.
    """
    chunk_hash = fingerprint(col("chunk")).alias("fingerprint")
    counts = (
        chunks.select("chunk")
        .distinct()
        .groupBy(chunk_hash)
        .agg(count("*").alias("variants"))
    )
    collisions = stored(counts.filter(col("variants") > 1), "ambiguous-fingerprints")
    colliding_text = when(col("variants").isNotNull(), col("chunk")).alias("chunk")
    return (
        chunks.select("*", chunk_hash)
        .join(broadcast_if_small(collisions), "fingerprint", "left")
        .withColumn("identifier", struct("position", "fingerprint", colliding_text))
        .groupBy("doc_id", "n_chars", "text_sha256")
        .agg(
            sort_array(collect_set("identifier")).alias("recipe"),
            count_if(col("position") == 0).alias("repeats"),
        )
    )

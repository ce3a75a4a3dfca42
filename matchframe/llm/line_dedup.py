"""Line-level deduplication of boilerplate shared across documents, such as notices and navigation.

Two Bloom filters identify candidate duplicate lines. Only the candidates are shuffled, to verify
them exactly and to choose the single document that retains each line.
"""

import string
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from matchframe.functions.parsing import with_pushdown_barrier
from matchframe.llm.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    document_key,
    stored,
    text_or_empty,
    join_document_results,
)
from matchframe.llm.repeat_filter import build_repeat_filter
from matchframe.llm.words import ASCII_SPACE
from matchframe.sources.workspace import keeps_only_result


@dataclass(frozen=True)
class LineRule:
    """Criteria for dropping duplicate lines.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least ``min_chars`` code points and occurs under at least
    ``min_documents`` ids, its lines are dropped from every document except the first one when ids
    are sorted by ``order``. Null ids count as a single document, which sorts last.
    """

    min_chars: int = 40
    min_documents: int = 5
    order: Literal["ascending", "descending"] = "descending"

    def __post_init__(self) -> None:
        if self.min_documents < 2:
            raise ValueError("A repeated line needs min_documents of at least 2")
        if self.order not in ("ascending", "descending"):
            raise ValueError(f"Unknown order {self.order!r}")


def dedup_lines(
    docs: DataFrame,
    rule: LineRule = LineRule(),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_dropped``.

    The full input row is preserved in the ``row`` struct. A null or empty text counts as one empty
    line. Duplicate rows count as a single document and have the same lines dropped.
    """
    lines_to_drop = _dropped_lines(docs, rule, max_broadcast_rows)
    if (
        lines_to_drop.agg(F.sum(size("dropped"))).first()[0] or 0
    ) <= max_broadcast_rows:
        lines_to_drop = broadcast(lines_to_drop)

    text = text_or_empty("row.text")
    lines = col("lines")
    dropped = col("dropped")
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), dropped)
    deduped_text = array_join(transform(kept_indices, lambda index: lines[index]), "\n")
    return (
        join_document_results(docs, lines_to_drop)
        .withColumn("lines", split(text, "\n"))
        .select(
            "row.doc_id",
            when(dropped.isNull(), text).otherwise(deduped_text).alias("text"),
            size(lines).cast("long").alias("n_lines"),
            coalesce(array_size(dropped), lit(0)).cast("long").alias("n_dropped"),
            "row",
        )
    )


def drop_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Remove duplicate lines from ``docs`` and drop any documents that become blank as a result.

    Updates ``n_chars``, if present, for modified documents. Other documents are left unchanged.
    """
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    is_unchanged = col("n_dropped") == 0
    has_text = col("text").rlike(r"\S")
    output_rows = when(is_unchanged, array("row")).when(has_text, array(updated_row))
    return dedup_lines(docs, rule).select(inline(output_rows))


@keeps_only_result
def _dropped_lines(
    docs: DataFrame, rule: LineRule, max_broadcast_rows: int
) -> DataFrame:
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    candidates = stored(
        _find_candidate_lines(texts, rule, max_broadcast_rows), "suspected-lines"
    )
    return _verify_candidate_lines(candidates, rule, max_broadcast_rows)


def _find_candidate_lines(
    texts: DataFrame, rule: LineRule, max_broadcast_rows: int
) -> DataFrame:
    """Return (``document``, ``number``, ``line``, ``hash``) for long lines that may be repeated."""
    all_lines = split("text", "\n")
    lines = (
        texts.select("document", posexplode(all_lines).alias("number", "line"))
        .withColumn("line", _strip(col("line")))
        .filter(F.length("line") >= rule.min_chars)
        .withColumn("hash", with_pushdown_barrier(_hash_line(col("line"))))
    )
    total_lines = texts.agg(F.sum(size(all_lines))).first()[0] or 0
    repeat_filter = build_repeat_filter(
        lines.select("hash"), total_lines, max_broadcast_rows
    )
    if repeat_filter.is_broadcast:
        return repeat_filter.suspects(lines)

    # The filter is too large to broadcast. Shuffle only the hashes, then join the text back in.
    candidates = repeat_filter.suspects(lines.drop("line"))
    line_refs = collect_set(struct("number", "hash")).alias("places")
    by_document = candidates.groupBy("document").agg(line_refs)

    def with_line(line_ref: Column) -> Column:
        return line_ref.withField("line", _strip(col("lines")[line_ref["number"]]))

    candidate_docs = texts.join(by_document, "document").withColumn("lines", all_lines)
    return candidate_docs.select("document", inline(transform("places", with_line)))


def _verify_candidate_lines(
    candidates: DataFrame, rule: LineRule, max_broadcast_rows: int
) -> DataFrame:
    """Return the ``dropped`` line numbers for each ``document`` that has lines to drop.

    Hash counts rule out most candidates as too infrequent, so only the rest are compared by text.
    """
    frequent_hashes = (
        candidates.groupBy("hash").count().filter(col("count") >= rule.min_documents)
    )
    frequent_hashes = broadcast_if_small(
        stored(frequent_hashes, "frequent-hashes"), max_broadcast_rows
    )
    key = translate("line", string.ascii_uppercase, string.ascii_lowercase)
    candidates = candidates.join(frequent_hashes, "hash", "left_semi").withColumn(
        "key", with_pushdown_barrier(key)
    )
    doc_id = col("document.doc_id")
    first_in_order = F.max if rule.order == "descending" else F.min
    docs_by_key = candidates.select("key", doc_id).distinct().groupBy("key")
    key_counts = docs_by_key.agg(
        count("*").alias("documents"), first_in_order("doc_id").alias("keeper")
    )
    duplicate_keys = stored(
        key_counts.filter(col("documents") >= rule.min_documents), "repeated-lines"
    )
    return (
        candidates.join(duplicate_keys, "key")
        .filter(~doc_id.eqNullSafe(col("keeper")))
        .groupBy("document")
        .agg(collect_set("number").alias("dropped"))
    )


def _hash_line(line: Column) -> Column:
    """Hash the lowercased line. Full lowercasing is faster than A-Z only and only adds candidates."""
    return xxhash64(lower(line))


def _strip(line: Column) -> Column:
    return btrim(line, lit(ASCII_SPACE))

r"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one block, each with its own ``<say>``::

    <turn>user<say>Hello<say>Anyone there?</turn>
    <turn>assistant<say>Yes</turn>

Markers inside a text or role are escaped by inserting a backslash after the ``<``, even if one is
already present: ``</turn>`` becomes ``<\/turn>``. All other content is unchanged, so the original
turns can be parsed back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    flatten,
    isnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from matchframe.llm.frames import (
    broadcast_if_small,
    stored,
    text_or_empty,
    with_group_ranks,
)

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"
TURNS_PER_SEGMENT = 256

_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|say)>)"
_SPANS_TYPE = "array<struct<start:bigint,length:bigint>>"


def escape(text: Column) -> Column:
    """Escape any chat markers in the text."""
    return regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format (``conv_id``, ``turn``, ``role``, ``text``) rows as segments of training text.

    Returns ``conv_id``, ``segment`` (0-based), ``is_last``, ``formatted`` and ``loss_spans``. Each
    span gives the 0-based ``start`` and ``length``, in code points within the segment, of a text
    whose role is in ``loss_roles``. A segment holds up to ``turns_per_segment`` turns regardless of
    their numbering, so most conversations fit in one and no task collects a very long conversation.
    Concatenating the segments in order yields the full conversation text.

    Turns are ordered by turn number (nulls last), with ties broken by role and text. A null role or
    text is treated as empty, duplicate rows are kept, and rows with a null ``conv_id`` form a
    single conversation.
    """
    if turns_per_segment < 1:
        raise ValueError("turns_per_segment must be at least 1")
    turn = struct(
        isnull("turn").alias("unnumbered"),
        col("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    keyed_df = turns.select(struct("conv_id").alias("conversation"), turn.alias("turn"))
    return (
        _assign_segments(keyed_df, turns_per_segment)
        .groupBy("conversation.conv_id", "segment")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            *[F.max(name).alias(name) for name in ("role_before", "role_after")],
        )
        .filter(size("turns") > 0)
        .withColumn("blocks", _merge_adjacent_turns(col("turns")))
        .withColumn("pieces", _pieces(col("blocks"), loss_roles))
        .select(
            "conv_id",
            "segment",
            isnull("role_after").alias("is_last"),
            array_join("pieces.text", "").alias("formatted"),
            _compute_loss_spans(col("pieces")).alias("loss_spans"),
        )
    )


def concat_segments(text: Column) -> Column:
    """Return an aggregate that concatenates a conversation's ``text`` values in segment order."""
    segments = sort_array(collect_list(struct("segment", text.alias("text"))))
    return array_join(segments["text"], "")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation or segment into its original (``role``, ``text``) turns.

    The role is null for turns that continue a block from the previous segment.
    """
    blocks = F.filter(split(formatted, CLOSE), lambda block: block != "")

    def parse_block(fields: Column) -> Column:
        role = when(fields[0] != "", unescape(substr(fields[0], lit(len(OPEN) + 1))))
        return transform(
            F.slice(fields, 2, size(fields) - 1),
            lambda text: struct(role.alias("role"), unescape(text).alias("text")),
        )

    return flatten(
        transform(transform(blocks, lambda block: split(block, SAY)), parse_block)
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the texts covered by a segment's loss mask."""
    texts = transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span["start"] + 1, span["length"])),
    )
    return array_join(texts, "")


def _assign_segments(df: DataFrame, segment_size: int) -> DataFrame:
    """Assign each turn a ``segment`` and add boundary rows with the roles before and after it.

    Only conversations that span multiple segments have their turns ranked.
    """
    long_df = df.groupBy("conversation").count().filter(col("count") > segment_size)
    long_df = broadcast_if_small(stored(long_df, "long-conversations"))
    ranked_df = with_group_ranks(
        df.join(long_df, "conversation", "left_semi"), "conversation", "turn"
    )
    rank, role = col("rank"), col("turn.role")

    def segment_at(offset: int) -> Column:
        return call_function("div", rank + offset, lit(segment_size))

    result_df = df.join(long_df, "conversation", "left_anti").withColumn(
        "segment", lit(0)
    )
    result_df = result_df.unionByName(
        ranked_df.withColumn("segment", segment_at(0)).drop("rank")
    )
    for offset, name in ((1, "role_before"), (-1, "role_after")):
        boundary_df = ranked_df.filter(
            (rank + offset >= 0) & (segment_at(offset) != segment_at(0))
        )
        roles_df = boundary_df.select(
            "conversation", segment_at(offset).alias("segment"), role.alias(name)
        )
        result_df = result_df.unionByName(roles_df, allowMissingColumns=True)
    return result_df


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into (``role``, ``texts``) blocks."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        extended_block = last_block.withField(
            "texts", array_append(last_block["texts"], turn["text"])
        )
        new_block = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        merged = concat(F.slice(blocks, 1, size(blocks) - 1), array(extended_block))
        same_role = last_block["role"] == turn["role"]
        return when(same_role, merged).otherwise(concat(blocks, array(new_block)))

    return aggregate(
        turns, array().cast("array<struct<role:string,texts:array<string>>>"), add_turn
    )


def _pieces(blocks: Column, loss_roles: Sequence[str]) -> Column:
    """Return a segment's markers and texts in order, as (``text``, ``in_loss``) structs."""

    def to_piece(text: Column, in_loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(in_loss).alias("in_loss"))

    def render_block(block: Column, index: Column) -> Column:
        role = block["role"]
        continues_previous = (index == 0) & role.eqNullSafe(col("role_before"))
        continues_in_next = (index == size(blocks) - 1) & role.eqNullSafe(
            col("role_after")
        )
        opening = when(continues_previous, "").otherwise(
            concat(lit(OPEN), escape(role))
        )
        body = transform(
            block["texts"],
            lambda text: array(
                to_piece(lit(SAY)), to_piece(escape(text), role.isin(*loss_roles))
            ),
        )
        closing = when(continues_in_next, "").otherwise(CLOSE)
        return concat(array(to_piece(opening)), flatten(body), array(to_piece(closing)))

    return flatten(transform(blocks, render_block))


def _compute_loss_spans(pieces: Column) -> Column:
    def add_piece(acc: Column, piece: Column) -> Column:
        length = F.length(piece["text"]).cast("long")
        span = array(struct(acc["at"].alias("start"), length.alias("length")))
        spans = when(piece["in_loss"], concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct((acc["at"] + length).alias("at"), spans.alias("spans"))

    initial = struct(
        lit(0).cast("long").alias("at"), array().cast(_SPANS_TYPE).alias("spans")
    )
    return aggregate(pieces, initial, add_piece, lambda acc: acc["spans"])

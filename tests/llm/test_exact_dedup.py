"""Tests for exact deduplication based on content-defined chunking."""

from pyspark.sql.functions import length

from matchframe.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    split_into_chunks,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import edge_case_rows, make_documents_df, random_text


def collect_chunks(spark, text: str) -> list[str]:
    chunks = split_into_chunks(make_documents_df(spark, [(1, text)])).orderBy(
        "position"
    )
    return [row.chunk for row in chunks.collect()]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (5, "a b"),
        (4, "ab"),
        (6, "a\tb"),
        (5, "a b"),
        (7, "AB"),
        (None, " "),
        (9, None),
    ]
    result = find_exact_duplicates(make_documents_df(spark, rows)).drop(
        "text_sha256", "n_chunks"
    )
    expected = [(5, 5, 4, True), (5, 5, 4, False), (4, 5, 4, False), (6, 5, 4, False)]
    expected += [(7, 7, 1, True), (None, None, 2, True), (9, None, 2, False)]
    assert_same_rows(result, expected)


def test_keeps_one_row_per_normalized_text_and_preserves_schema(spark):
    rows = [*edge_case_rows(), (500, "same id"), (500, "same  id"), (500, "same  id")]
    by_precedence = sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    )
    expected = {
        b"".join((row[1] or "").encode().split()): row
        for row in reversed(by_precedence)
    }
    docs = make_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(deduped_df.select("doc_id", "text"), expected.values())
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_colliding_fingerprints_do_not_merge_different_texts(spark):
    docs = make_documents_df(spark, edge_case_rows())
    with_collisions = find_exact_duplicates(
        docs, fingerprint=lambda chunk: length(chunk) % 2
    )
    assert_same_rows(with_collisions, find_exact_duplicates(docs))


def test_insertion_changes_only_adjacent_chunks(spark):
    text = random_text(1, 5000)
    before = collect_chunks(spark, text)
    after = collect_chunks(spark, f"A new opening. {text}")
    assert "".join(before) == "".join(text.split())
    assert len(before) > 10
    assert len(set(before) - set(after)) <= 1


def test_chunk_size_is_capped_for_text_without_boundaries(spark):
    chunks = collect_chunks(spark, "😀" * 100_000)
    assert "".join(chunks) == "😀" * 100_000
    assert max(map(len, chunks)) <= 256 * 128

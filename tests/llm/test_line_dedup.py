"""Test that the Bloom filters have no false negatives and only confirmed duplicates are dropped."""

import pytest
from pyspark.sql.functions import lit, xxhash64

from matchframe.llm.line_dedup import LineRule, dedup_lines, drop_repeated_lines
from matchframe.llm.repeat_filter import build_repeat_filter
from tests.comparison import assert_same_rows
from tests.llm.corpora import edge_case_rows, make_documents_df


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(0, 50_000, numPartitions=5).union(spark.range(1000))
    hashes_df = ids_df.withColumn("hash", xxhash64("id"))
    candidates_df = build_repeat_filter(hashes_df, 51_000).suspects(hashes_df)
    assert candidates_df.filter("id < 1000").count() == 2000
    assert candidates_df.filter("id >= 1000").count() < 0.01 * 49_000


def test_first_document_in_sort_order_keeps_duplicate_line(spark):
    rows = [(1, "menu\na"), (2, " MENU\nb\nmenu"), (3, "menu"), (4, None), (5, "a")]
    docs_df = make_documents_df(spark, rows)
    rule = LineRule(min_chars=2, min_documents=2, order="ascending")
    deduped_df = drop_repeated_lines(docs_df.withColumn("n_chars", lit(99)), rule)
    assert deduped_df.columns == [*docs_df.columns, "n_chars"]
    expected = [(1, "menu\na", 99), (2, "b", 1), (4, None, 99), (5, "a", 99)]
    assert_same_rows(deduped_df.select("doc_id", "text", "n_chars"), expected)


def test_result_is_unchanged_when_filter_is_too_large_to_broadcast(spark, configure):
    docs_df = make_documents_df(spark, edge_case_rows())
    expected = dedup_lines(docs_df).drop("row").collect()
    assert any(row.n_dropped for row in expected)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(dedup_lines(docs_df, max_broadcast_rows=0).drop("row"), expected)


def test_rejects_min_documents_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        LineRule(min_documents=1)

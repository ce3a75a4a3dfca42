"""Tests for phrase and proximity search in the positional index, and benchmark decontamination."""

from dataclasses import replace

from matchframe.llm.decontamination import contamination, drop_contaminated
from matchframe.llm.positional_index import PositionalIndex
from matchframe.sources.tables import small_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents_df, random_text

TEXTS = [
    (1, "The quick brown fox; the QUICK brown fox!"),
    (2, "the quick old brown fox"),
    (3, "quick the the the the brown fox"),
    (4, "quick brown quick brown"),
]


def search(spark, index: PositionalIndex, words: list[str], slack: int = 0):
    phrases = [(0, words), (1, []), (2, ["quick", "unheard"])]
    hits = index.search(
        small_table(spark, "phrase_id long, words array<string>", phrases), slack
    )
    return hits.select("document.doc_id", "start")


def test_persisted_index_supports_phrase_and_proximity_search(spark, tmp_path):
    PositionalIndex.build(make_documents_df(spark, TEXTS), str(tmp_path / "index"))
    index = PositionalIndex.load(spark, str(tmp_path / "index"))
    words = ["quick", "brown", "fox"]
    assert_same_rows(search(spark, index, words), [(1, 1), (1, 5)])
    assert_same_rows(search(spark, index, words, slack=1), [(1, 1), (1, 5), (2, 2)])


def test_search_works_with_broadcast_joins_disabled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    index = replace(
        PositionalIndex.build(make_documents_df(spark, TEXTS)), max_broadcast_rows=-1
    )
    assert_same_rows(search(spark, index, ["the", "the", "the"]), [(3, 1), (3, 2)])


def test_drops_documents_with_at_least_five_percent_contaminated_words(spark):
    item = random_text(1, 13)
    docs = make_documents_df(
        spark,
        [(n, f"{item} {random_text(2, n - 13)}") for n in (260, 261)] + [(0, None)],
    )
    clean_df = drop_contaminated(
        docs, small_table(spark, "item_id long, text string", [(1, item)])
    )
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id"), [(261,), (0,)])


def test_empty_benchmark_reports_no_contamination(spark):
    benchmark = small_table(spark, "item_id long, text string")
    result = contamination(make_documents_df(spark, TEXTS[:1]), benchmark)
    assert_same_rows(result.drop("document"), [(1, 8, 0, [], False)])

"""Test that the corpus queries match their reference SQL and handle edge-case input."""

from collections import Counter

import pytest

from matchframe.llm import queries
from tests.comparison import assert_matches_sql
from tests.llm import corpora

WITH_SQL = ["exact_copies", "near_copies", "benchmark_overlap", "repeated_lines"]
MODEL_BASED_QUERIES = [
    "quality_scores",
    "toxicity_scores",
    "document_languages",
    "main_texts",
]


@pytest.mark.parametrize("folder", ["small_data", "awkward_corpus"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    reference_sql = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, data_dir), data_dir, reference_sql)


@pytest.mark.parametrize("name", MODEL_BASED_QUERIES)
def test_model_based_query_returns_result_for_every_edge_case_row(
    spark, awkward_corpus, name
):
    rows = getattr(queries, name)(spark, awkward_corpus).collect()
    assert Counter(row[0] for row in rows) == Counter(
        row[0] for row in corpora.edge_case_rows()
    )
    if name == "main_texts":
        assert all(row.n_chars == len(row.text) for row in rows)
    else:
        assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)


@pytest.mark.parametrize("name", [*WITH_SQL, *MODEL_BASED_QUERIES, "token_round_trip"])
def test_empty_input_returns_no_rows(spark, empty_corpus, name):
    assert getattr(queries, name)(spark, empty_corpus).collect() == []

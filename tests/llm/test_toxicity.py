"""Test that block-max search is exact and nearest-neighbour voting detects toxic documents."""

import numpy as np
import pytest

from matchframe.llm import queries, toxicity
from matchframe.llm.batches import lengths_to_offsets
from matchframe.llm.block_max import BlockMaxIndex
from matchframe.sources.tables import small_table
from tests.llm.corpora import make_documents_df, random_text, read_rows


def test_pruned_search_matches_brute_force(monkeypatch):
    rng = np.random.default_rng(0)
    dense = (
        rng.integers(1, 9, (6000, 300)) ** 3 * (rng.random((6000, 300)) < 0.01) / 512
    )
    rows, terms = np.nonzero(dense)
    offsets = lengths_to_offsets(np.count_nonzero(dense, axis=1))
    index = BlockMaxIndex.build(offsets, terms, dense[rows, terms], 300)
    visited_blocks = []
    original_score_blocks = BlockMaxIndex._score_blocks

    def score_blocks_spy(self, blocks, *args):
        visited_blocks.extend(blocks)
        return original_score_blocks(self, blocks, *args)

    monkeypatch.setattr(BlockMaxIndex, "_score_blocks", score_blocks_spy)
    for query in dense[:300]:
        dot_products = dense @ query
        expected = [
            i for i in np.argsort(-dot_products, kind="stable")[:5] if dot_products[i]
        ]
        neighbours, scores = index.nearest(np.flatnonzero(query), query[query > 0], 5)
        assert list(neighbours) == expected
        assert scores == pytest.approx(dot_products[expected])
    assert len(visited_blocks) < 0.25 * 300 * index.n_blocks


def test_held_out_scores_are_accurate_and_calibrated(spark, large_data):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_data, "labels")}
    scored = queries.toxicity_scores(spark, large_data).collect()
    eval_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    scores, y_true = np.array([(row.score, labels[row.doc_id]) for row in eval_rows]).T
    assert np.mean(scores[y_true == 1] >= 0.5) > 0.85
    assert np.mean(scores[y_true == 0] >= 0.5) < 0.01
    assert abs(scores.mean() - y_true.mean()) < 0.02
    assert not {row.nearest_id for row in scored} & {
        row.doc_id for row in scored if row.held_out
    }


@pytest.mark.parametrize("max_postings", [1000, 5])
def test_detects_insult_at_end_of_long_text_with_evidence(spark, max_postings):
    # "Grobnik" is a made-up insult.
    rows = [
        (n, random_text(n, 30) + " grobnik" * (n % 3 + 1) * (n < 15)) for n in range(60)
    ]
    labels_df = small_table(
        spark, "doc_id long, label int", [(n, int(n < 15)) for n in range(60)]
    )
    docs_df = make_documents_df(
        spark, [*rows, (100, f"{random_text(100, 20_000)} GROBNIKS!"), (101, None)]
    )
    settings = toxicity.NeighbourSettings(max_postings=max_postings)
    model, vectors_df = toxicity.fit_toxicity_model(docs_df, labels_df, settings)
    results = {
        row.doc_id: row for row in toxicity.score_toxicity(vectors_df, model).collect()
    }
    assert set(model.terms) == {
        "grobnik",
        "gro*",
        "grobn*",
        "grobnik*",
        toxicity.ANY_WORD,
    }
    assert len(model.index.weights) <= max_postings
    assert results[100].score > 0.8
    assert all(
        example.doc_id < 15 and not example.clean for example in results[100].evidence
    )
    word_idf = 1 + np.log(63 / 16)
    stem_idf = 1 + np.log(63 / 17)
    query = np.array([0, stem_idf, stem_idf, stem_idf, 1 + np.log(20_001)])
    n_insults = results[100].evidence[0].doc_id % 3 + 1
    example = np.array([word_idf, stem_idf, stem_idf, stem_idf, 1]) * (
        1 + np.log([n_insults] * 4 + [30 + n_insults])
    )
    cosine = query @ example / np.linalg.norm(query) / np.linalg.norm(example)
    assert results[100].evidence[0].cosine == pytest.approx(cosine)
    assert results[101].score < 0.01
    assert results[101].evidence == []


def test_learns_stem_from_few_examples_with_multiple_word_forms(spark):
    # The words that start with "zmorf" are made-up insults.
    insults = [" zmorfa zmorfe zmorfi", " zmorfo zmorfu zmorfy"]
    rows = [(n, random_text(n, 30) + (insults[n] if n < 2 else "")) for n in range(40)]
    labels_df = small_table(
        spark, "doc_id long, label int", [(n, int(n < 2)) for n in range(40)]
    )
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            (100, f"{random_text(100, 30)} zmorfen zmorfs"),
            (101, random_text(7, 9)),
        ],
    )
    model, vectors_df = toxicity.fit_toxicity_model(docs_df, labels_df)
    scores = dict(
        toxicity.score_toxicity(vectors_df, model).select("doc_id", "score").collect()
    )
    assert set(model.terms) == {"zmo*", "zmorf*", toxicity.ANY_WORD}
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == {0, 1, 100}

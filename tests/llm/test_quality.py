"""Test the boosted-tree quality classifier and its full-text document statistics."""

import numpy as np
import pytest

from matchframe.llm import quality, queries
from matchframe.llm.boosting import TreeSettings, fit_boosted_trees, sigmoid
from matchframe.llm.frames import sample_binary_labels
from matchframe.sources.tables import small_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents_df, read_rows


def test_held_out_recall_is_high_for_both_classes(spark, medium_data):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_data, "labels")}
    scored = queries.quality_scores(spark, medium_data).filter("held_out").collect()
    for label in (0, 1):
        correct = [
            row.predicted == label for row in scored if labels.get(row.doc_id) == label
        ]
        assert np.mean(correct) > 0.85


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(0).random((3000, 4)).astype(np.float32)
    labels = ((rows[:, 0] > 0.4) ^ (rows[:, 2] > 0.7)).astype(int)
    model = fit_boosted_trees(rows[:2000], labels[:2000], TreeSettings(trees=30))
    scores = model.probabilities(rows[2000:])
    assert np.mean((scores >= 0.5) == labels[2000:]) > 0.97

    margin = model.bias
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if rows[2000, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert scores[0] == pytest.approx(sigmoid(margin))


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([1, 1, 1], 0.8, 1)]
)
def test_too_few_labels_give_constant_prediction(labels, low, high):
    model = fit_boosted_trees(
        np.ones((len(labels), 2)), np.array(labels), TreeSettings()
    )
    assert low <= model.probabilities(np.zeros((1, 2)))[0] <= high


def test_document_statistics_match_hand_computed_values(spark):
    docs_df = make_documents_df(spark, [(1, "Go go GO!\n42"), (2, None), (3, "")])
    stats_by_doc = dict(
        quality.compute_document_statistics(docs_df.coalesce(1)).collect()
    )
    assert stats_by_doc[2] == stats_by_doc[3] == [0] * len(quality.STATISTICS)
    expected = {
        "chars": 12,
        "words": 4,
        "upper_share": 3 / 12,
        "space_share": 2 / 12,
        "newline_share": 1 / 12,
        "mean_word_length": 9 / 4,
        "distinct_word_share": 3 / 4,
        "stutter_share": 1 / 4,
        "odd_end_share": 1 / 4,
    }
    actual = dict(zip(quality.STATISTICS, stats_by_doc[1], strict=True))
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_label_sampling_resolves_conflicts_and_is_independent_of_partitioning(spark):
    rows = [(1, 1), (1, 0), (2, 0), (2, 0), (2, 1), (3, None), (None, 1), (4, 2)]
    labels_df = small_table(spark, "doc_id long, label int", rows)
    assert_same_rows(sample_binary_labels(labels_df, 9), [(1, 1), (2, 0)])
    large_df = spark.range(5000).selectExpr("id AS doc_id", "id % 2 AS label")
    assert sample_binary_labels(large_df, 200).count() == 200
    assert_same_rows(
        sample_binary_labels(large_df, 200),
        sample_binary_labels(large_df.repartition(3), 200),
    )

"""Test that the filtered Jaccard join finds the same pairs and clusters as a brute-force search."""

import random
from collections import Counter
from itertools import combinations

import pytest

from matchframe.llm import jaccard_join, shingles
from matchframe.llm.components import connected_components
from matchframe.llm.jaccard_join import JoinSettings
from matchframe.sources.tables import small_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents_df, replace_words, random_text


def brute_force_similar_pairs(
    texts: list[str], settings: JoinSettings
) -> dict[tuple[int, int], float]:
    sets, width = [], settings.shingle_words
    for words in map(str.split, texts):
        sets.append(
            {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        )
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if 100 * len(sets[a] & sets[b]) >= settings.min_percent * len(sets[a] | sets[b])
    }


def connected_component_labels(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def dense_texts() -> list[str]:
    """Return distinct short texts from a small vocabulary, so many pairs sit at the threshold."""
    rng = random.Random(3)
    samples = [rng.sample("abcdefghijklmnop", rng.randint(2, 9)) for _ in range(250)]
    return sorted({" ".join(sorted(words)) for words in samples})


def test_clusters_match_brute_force(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = dense_texts()
    settings = JoinSettings(shingle_words=1, tile_sets=8)
    clusters_df = jaccard_join.near_duplicates(
        make_documents_df(spark, list(enumerate(texts))), settings
    )
    expected = connected_component_labels(
        len(texts), brute_force_similar_pairs(texts, settings)
    )
    assert 20 < len(set(expected)) < len(texts) - 20
    assert_same_rows(clusters_df.select("doc_id", "component_id"), enumerate(expected))


@pytest.mark.parametrize(("percent", "orders"), [(75, 1), (60, 4)])
def test_similar_pairs_match_brute_force(spark, percent, orders):
    texts = dense_texts()
    settings = JoinSettings(1, percent, orders, tile_sets=8)
    pairs_df, members_df = jaccard_join.find_similar_pairs(
        make_documents_df(spark, list(enumerate(texts))), settings
    )
    doc_id_by_set = {row.set_id: row.doc_id for row in members_df.collect()}
    actual = [
        (*sorted((doc_id_by_set[a], doc_id_by_set[b])), jaccard)
        for a, b, jaccard in pairs_df.collect()
    ]
    assert_same_rows(
        actual,
        [
            (*pair, value)
            for pair, value in brute_force_similar_pairs(texts, settings).items()
        ],
    )


@pytest.mark.parametrize("fan_out", [4096, 5])
def test_unshared_shingle_counts_are_independent_of_fan_out(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(shingles, "FAN_OUT", fan_out)
    texts = [
        f"{random_text(n, 50)} {random_text(n % 7 + 100, 20)}".split()
        for n in range(60)
    ]
    doc_freq = Counter(word for words in texts for word in set(words))
    texts_df = small_table(
        spark, "holder long, text string", enumerate(map(" ".join, texts))
    )
    unshared_df = (
        shingles.count_unshared_shingles(texts_df, 1, len(doc_freq))
        .groupBy("holder")
        .sum("private")
    )
    assert_same_rows(
        unshared_df, enumerate(sum(doc_freq[w] == 1 for w in set(t)) for t in texts)
    )


@pytest.mark.parametrize(
    ("most_edits", "excerpts", "comparisons_each"),
    [(4, 12, 3), (7, 0, 10)],
    ids=["near copies and excerpts", "near copies and near misses"],
)
def test_large_cluster_needs_few_comparisons(
    spark, monkeypatch, most_edits, excerpts, comparisons_each
):
    pair_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    texts = [
        replace_words(random_text(1, 150), seed, seed % (most_edits + 1))
        for seed in range(600)
    ]
    # Excerpts look central in every bucket, but are too short to match the full-length texts.
    texts += [
        " ".join(random_text(1, 150).split()[10 * n : 10 * n + 40])
        for n in range(excerpts)
    ]
    clusters_df = jaccard_join.near_duplicates(
        make_documents_df(spark, list(enumerate(texts)))
    )
    expected = connected_component_labels(
        len(texts), brute_force_similar_pairs(texts, JoinSettings())
    )
    assert_same_rows(clusters_df.select("doc_id", "component_id"), enumerate(expected))
    assert sum(pair_counts) < comparisons_each * len(texts)


def test_keeps_one_row_per_cluster_even_with_duplicate_rows(spark):
    text = random_text(1, 100)
    rows = [
        (2, text),
        (2, text),
        (3, replace_words(text, 0, 1)),
        (None, text),
        (4, ""),
        (5, ""),
        (6, "x"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(2, text), (4, ""), (5, ""), (6, "x")]
    )


def test_connected_components_merge_across_partitions(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(200)] + [
        (300, node) for node in range(301, 400)
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    roots = dict(
        connected_components(small_table(spark, "a long, b long", edges), 100).collect()
    )
    expected = connected_component_labels(600, edges)
    assert roots.keys() == {node for edge in edges for node in edge}
    assert all(expected[root] == expected[node] for node, root in roots.items())
    assert len(set(roots.values())) == len({expected[node] for node in roots})

"""Tests for team ratings and connected components against pure-Python reference implementations."""

import random
from statistics import mean

import pytest

from matchframe.operators import connections, elo, ratings
from matchframe.operators.blocks import BLOCK_ROWS_SETTING
from matchframe.queries import teams
from tests import brute_force, samples
from tests.comparison import assert_same_rows
from tests.samples import make_match


@pytest.mark.parametrize("folder", ["small_data", "awkward_data"])
@pytest.mark.parametrize(
    "name",
    ["elo_ratings", "team_strengths", "attack_defence_ratings", "connected_teams"],
)
def test_query_matches_reference_implementation(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    expected = getattr(brute_force, name)(samples.read_rows(data_dir, "match_history"))
    assert_same_rows(getattr(teams, name)(spark, data_dir), expected)


def test_peak_rating_excludes_initial_rating(spark):
    ratings_df = elo.elo_ratings(
        samples.make_history_df(spark, [make_match(1, "2020-01-01", "Ash", "Birch")])
    )
    assert_same_rows(
        ratings_df,
        [("North", "Ash", 1, 1510.0, 1510.0), ("North", "Birch", 1, 1490.0, 1490.0)],
    )


def test_large_league_is_replayed_in_blocks(spark, configure):
    configure({BLOCK_ROWS_SETTING: "150"})
    rows = samples.edge_case_matches()
    actual = elo.elo_ratings(samples.make_history_df(spark, rows)).collect()
    assert_same_rows(actual, brute_force.elo_ratings(rows))
    assert mean(row["rating"] for row in actual) == pytest.approx(1500)


def test_multi_block_step_handles_matches_between_groups(spark, configure):
    configure(
        {
            BLOCK_ROWS_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = [
        m for group_id in range(8) for m in samples.isolated_match_group(120, group_id)
    ]
    cross_group_matches = [
        make_match(-n, f"{2017 + n}-06-01", f"Ash {n}", "Oak 0") for n in range(1, 6)
    ]
    ratings_df = elo.elo_ratings(
        samples.make_history_df(spark, rows + cross_group_matches), max_steps=3
    )
    assert_same_rows(ratings_df, brute_force.elo_ratings(rows + cross_group_matches))


def test_each_step_of_large_league_runs_on_multiple_tasks(
    spark, configure, monkeypatch
):
    configure(
        {
            BLOCK_ROWS_SETTING: "250",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    partition_counts = []
    original_repartition = elo._dealt

    def repartition_spy(results):
        partition_counts.append(
            original_repartition(results)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
        )
        return original_repartition(results)

    monkeypatch.setattr(elo, "_dealt", repartition_spy)
    rows = [
        m for group_id in range(8) for m in samples.isolated_match_group(120, group_id)
    ]
    assert_same_rows(
        elo.elo_ratings(samples.make_history_df(spark, rows)),
        brute_force.elo_ratings(rows),
    )
    *partitions_per_step, other_league_partitions = partition_counts
    assert len(partitions_per_step) > 2
    assert min(partitions_per_step) > 2
    assert other_league_partitions == 0


def test_join_based_ratings_for_large_seasons_match_reference(spark):
    rows = [
        *samples.edge_case_matches(),
        make_match(10**7, "2020-01-01", "Ash", "Elm", fthg=-1),
    ]
    ratings_df = ratings.attack_defence_ratings(
        samples.make_history_df(spark, rows), matches_per_task=80
    )
    assert_same_rows(ratings_df, brute_force.attack_defence_ratings(rows))


def test_connected_components_merge_long_chains_across_tasks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    edges = [(f"T{n:03d}", f"T{n + 1:03d}") for n in range(300) if n != 200]
    edges += [("Hub", f"S{n}") for n in range(150)] + [
        ("Alone", "Alone"),
        ("Half", None),
    ]
    random.Random(0).shuffle(edges)
    rows = [make_match(n, "2020-01-01", *edge) for n, edge in enumerate(edges)]
    components_df = connections.connected_teams(
        samples.make_history_df(spark, rows), links_per_merge=40
    )
    assert_same_rows(components_df, brute_force.connected_teams(rows))

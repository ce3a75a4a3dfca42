"""Tests that sketch-based approximations stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from matchframe.operators import sketches
from matchframe.queries import estimates
from tests import samples


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_within_tolerance_at_every_rollup_level(spark, data_dir):
    groups = defaultdict(list)
    for row in samples.read_rows(data_dir, "match_history"):
        league = row["league_name"]
        for key in [(league, row["match_date"].year), (league, None), (None, None)]:
            groups[key].append(row)
    actual = estimates.approx_distinct_keys(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(list(groups))
    for league, year, match_count, *approx_counts in actual:
        rows = groups[league, year]
        pairs = {frozenset([row["home_team"], row["away_team"]]) for row in rows}
        exact_counts = [
            len(set().union(*pairs) - {None}),
            sum(None not in pair for pair in pairs),
            len({row["referee"] for row in rows} - {None}),
        ]
        assert match_count == len(rows)
        assert approx_counts == [
            pytest.approx(n, rel=0.05, abs=3) if n else 0 for n in exact_counts
        ]


def test_approx_quantiles_within_rank_error(spark, data_dir):
    columns_by_statistic = {
        "goals": ("fthg", "ftag"),
        "shots": ("home_shots", "away_shots"),
        "shots_on_target": ("hst", "ast"),
        "corners": ("hc", "ac"),
        "attendance": ("attendance",),
    }
    groups = defaultdict(list)
    for row in samples.read_rows(data_dir, "match_history"):
        for statistic, columns in columns_by_statistic.items():
            if None not in (values := [row[name] for name in columns]):
                groups[row["league_name"], statistic].append(sum(values))
    actual = estimates.approx_statistic_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(list(groups))
    for league, statistic, n, *quantiles in actual:
        values = sorted(groups[league, statistic])
        assert n == len(values)
        assert quantiles == sorted(quantiles)
        for q, estimate in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            allowed_values = [
                v
                for rank, v in enumerate(values, 1)
                if abs(rank - q * n) <= 0.005 * n + 1
            ]
            assert estimate in allowed_values


def assert_frequent_pairings(actual: list, exact_counts: Counter) -> None:
    total = exact_counts.total()
    approx_counts = {
        (row["home_team"], row["away_team"]): row["requests"] for row in actual
    }
    assert len(approx_counts) == len(actual)
    assert {row["total_requests"] for row in actual} == {total}
    assert set(approx_counts) >= {
        pairing for pairing, n in exact_counts.items() if n >= 0.002 * total
    }
    for pairing, approx_count in approx_counts.items():
        assert exact_counts[pairing] >= 0.001 * total
        assert abs(approx_count - exact_counts[pairing]) <= 0.0005 * total


def test_frequent_pairings_ignore_case(spark, data_dir):
    pairings = [
        (f["home_team"], f["away_team"])
        for f in samples.read_rows(data_dir, "fixtures")
    ]
    counts = Counter((h.lower(), a.lower()) for h, a in pairings if None not in (h, a))
    assert_frequent_pairings(
        estimates.approx_frequent_fixtures(spark, data_dir).collect(), counts
    )


def test_frequent_pairings_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    home_team = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, -floor(sqrt(row_id) / 2))
    fixtures_df = spark.range(300_000, numPartitions=7).select(
        home_team.otherwise(row_id).cast("string").alias("home_team"),
        lit("ash").alias("away_team"),
    )
    counts = Counter(
        (name, "ash") for name in fixtures_df.toArrow()["home_team"].to_pylist()
    )
    assert_frequent_pairings(
        sketches.approx_frequent_fixtures(fixtures_df).collect(), counts
    )

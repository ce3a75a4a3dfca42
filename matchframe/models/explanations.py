"""Global feature importance and per-fixture Shapley explanations for the classifier."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    first,
    lead,
    lit,
    lower,
    pmod,
    posexplode_outer,
    when,
    xxhash64,
)

from matchframe.functions.results import SIDES
from matchframe.models.bundle import ModelBundle
from matchframe.models.classifier import MatchClassifier
from matchframe.models.metrics import log_loss
from matchframe.models.scoring import model_input
from matchframe.operators.features import ALL_FEATURES, SHOTS_DIFFERENCES
from matchframe.operators.fixtures import SCORED, Snapshots, with_features
from matchframe.operators.form import FORM_MEASURES, SHOTS_FORM
from matchframe.operators.head_to_head import H2H_COLUMNS
from matchframe.operators.keyed import lookup
from matchframe.schema import MATCH_ORDER
from matchframe.session import shuffle_partitions
from matchframe.sources.tables import small_table

FEATURE_GROUPS = ("form", "momentum", "shots", "head_to_head")
FEATURE_TO_GROUP = {
    **dict.fromkeys(ALL_FEATURES, "form"),
    **dict.fromkeys(("home_momentum", "away_momentum", "diff_momentum"), "momentum"),
    **dict.fromkeys(SHOTS_DIFFERENCES, "shots"),
    **dict.fromkeys((*H2H_COLUMNS, "diff_h2h"), "head_to_head"),
    "league_name": "league",
}
# Feature values are permuted within random groups of roughly this many test rows.
PERMUTATION_GROUP_ROWS = 1_000

_IMPORTANCE_SCHEMA = "ranking int, feature string, feature_group string, log_loss_increase double, split_gain double"


def compute_feature_importance(
    classifier: MatchClassifier, test_df: DataFrame
) -> DataFrame:
    """Rank the features by importance, treating the league as one additional feature.

    ``log_loss_increase`` is the permutation importance: the increase in test log loss when the
    feature is permuted across matches. It determines the ranking and is null without test rows.
    ``split_gain`` is the feature's fraction of the trees' total split gain in training.
    """
    spark = test_df.sparkSession
    if classifier.trees is None:
        return small_table(spark, _IMPORTANCE_SCHEMA)
    input_cols = [*classifier.encoding.features, "league_name"]
    split_gain = dict(zip(input_cols, classifier.trees.gain_shares(), strict=True))
    loss_increase = _compute_permutation_importance(classifier, test_df)
    ranked = sorted(
        split_gain,
        key=lambda name: (-loss_increase.get(name, 0.0), -split_gain[name], name),
    )
    rows = [
        (
            ranking,
            name,
            FEATURE_TO_GROUP[name],
            loss_increase.get(name),
            split_gain[name],
        )
        for ranking, name in enumerate(ranked, start=1)
    ]
    return small_table(spark, _IMPORTANCE_SCHEMA, rows)


def explain_scores(
    fixtures: DataFrame, bundle: ModelBundle, h2h_records: DataFrame | None
) -> DataFrame:
    """Decompose each scorable fixture's ``p_home`` into a baseline and feature group contributions.

    The baseline is the home win probability for two average teams with no head-to-head history.
    Contributions are exact Shapley values: the fixture is scored with every subset of the four
    groups at its actual values and the rest at the baseline's. With the baseline they sum to
    ``p_home``. Team pairs are deduplicated, so each is computed only once.
    """
    join_keys = {"host": lower("home_team"), "visitor": lower("away_team")}
    requests = fixtures.select("fixture_id", "home_team", "away_team").withColumns(
        join_keys
    )
    team_pairs = requests.select(*join_keys).distinct().toDF("home_team", "away_team")
    scorable = model_input(team_pairs, bundle, h2h_records).filter(
        col("status") == SCORED
    )
    contributions = _compute_shapley_values(scorable, bundle).withColumnsRenamed(
        {"home_team": "host", "away_team": "visitor"}
    )
    return lookup(requests, contributions, list(join_keys), "inner").drop(*join_keys)


def _compute_shapley_values(team_pairs: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Compute each feature group's Shapley value, representing subsets of groups as bitmasks."""
    baseline = _build_baseline_fixture(bundle.snapshots)
    subsets = range(2 ** len(FEATURE_GROUPS))
    classifier = bundle.classifier

    def get_excluded_features(subset: int) -> list[str]:
        groups = [
            name for bit, name in enumerate(FEATURE_GROUPS) if not subset >> bit & 1
        ]
        return [
            name
            for name in classifier.encoding.features
            if FEATURE_TO_GROUP[name] in groups
        ]

    def subset_probability(subset: int) -> Column:
        return F.max(when(col("subset") == subset, col("p_home")))

    def shapley_value(group: int) -> Column:
        weights = lit([_shapley_weight(group, subset) for subset in subsets])
        return F.sum(weights[col("subset")] * col("p_home"))

    df = team_pairs.repartition(
        shuffle_partitions(team_pairs.sparkSession), "home_team", "away_team"
    )
    if classifier.trees is None:
        probabilities = array_repeat(lit(None).cast("double"), len(subsets))
    else:
        df = classifier.with_bins(df)
        probabilities = classifier.blended_chances(
            classifier.bins_of(baseline), map(get_excluded_features, subsets)
        )
    return (
        df.select(
            "home_team",
            "away_team",
            posexplode_outer(probabilities).alias("subset", "p_home"),
        )
        .groupBy("home_team", "away_team")
        .agg(
            subset_probability(subsets[-1]).alias("p_home"),
            subset_probability(0).alias("baseline"),
            *[
                shapley_value(group).alias(name)
                for group, name in enumerate(FEATURE_GROUPS)
            ],
        )
    )


def _compute_permutation_importance(
    classifier: MatchClassifier, test_df: DataFrame
) -> dict[str, float]:
    """Return the log loss increase per input when it is taken from the next row in random order."""
    input_cols = [*classifier.encoding.features, "league_name"]
    n_groups = math.ceil(test_df.count() / PERMUTATION_GROUP_ROWS)
    if n_groups == 0:
        return {}
    match_hash = xxhash64("match_id")
    window = Window.partitionBy("group").orderBy(match_hash)
    permuted_bins = coalesce(lead("bins").over(window), first("bins").over(window))
    probabilities = classifier.blended_chances(
        col("other"), [[], *[[name] for name in input_cols]]
    )
    variants = (
        classifier.with_bins(test_df)
        .withColumn("group", pmod(match_hash, lit(n_groups)))
        .repartition(min(n_groups, shuffle_partitions(test_df.sparkSession)), "group")
        .withColumn("other", permuted_bins)
        .select("ftr", posexplode_outer(probabilities).alias("variant", "p_home"))
    )
    losses = dict(variants.groupBy("variant").agg(log_loss()).collect())
    return {
        name: losses[variant] - losses[0]
        for variant, name in enumerate(input_cols, start=1)
    }


def _build_baseline_fixture(snapshots: Snapshots) -> dict[str, float]:
    """Return the features of a fixture between two average teams with no head-to-head record."""

    def average_snapshots(df: DataFrame) -> DataFrame:
        measures = [
            name for name in (*FORM_MEASURES, *SHOTS_FORM) if name in df.columns
        ]
        return df.agg(
            lit("average").alias("team"),
            *[F.max(name).alias(name) for name in MATCH_ORDER],
            *[avg(name).alias(name) for name in measures],
        )

    mean_snapshots = Snapshots(
        *[average_snapshots(snapshots.of(side)) for side in SIDES]
    )
    spark = snapshots.home.sparkSession
    fixture = small_table(
        spark, "home_team string, away_team string", [("average", "average")]
    )
    return with_features(fixture, mean_snapshots, records=None).first().asDict()


def _shapley_weight(group: int, subset: int) -> float:
    """Return a subset's weight in a group's Shapley value, positive if it includes the group."""
    n_groups = len(FEATURE_GROUPS)
    n_others = (subset & ~(1 << group)).bit_count()
    sign = 1 if subset >> group & 1 else -1
    return sign / (n_groups * math.comb(n_groups - 1, n_others))

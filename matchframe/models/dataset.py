"""Dataset preparation: the train/test split by date, class weights and feature encoding."""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    concat,
    lit,
    posexplode,
    stddev_pop,
    transform,
    when,
)

from matchframe.functions.results import HOME, is_decisive
from matchframe.operators.features import MATCH_FACTS, FeatureTable
from matchframe.sources.tables import small_table
from matchframe.sources.workspace import materialize

# The first day of the test period.
TEST_START = dt.date(2022, 1, 1)
# A feature with a standard deviation below this is treated as constant.
MIN_STDDEV = 1e-9


@dataclass(frozen=True)
class Encoding:
    """The model's input layout: the features in order, then the one-hot encoded training leagues."""

    features: tuple[str, ...]
    leagues: tuple[str, ...]

    @classmethod
    def learn(cls, train_df: DataFrame, features: Sequence[str]) -> "Encoding":
        """Fit the encoding on the training set's distinct leagues, sorted by code point."""
        leagues = train_df.select("league_name").distinct().collect()
        return cls(tuple(features), tuple(sorted(league for (league,) in leagues)))

    def league_index(self) -> Column:
        """Return the zero-based index of the row's league, or null for an unknown league."""
        position = array_position(self._known_leagues(), col("league_name"))
        return when(position > 0, (position - 1).cast("int"))

    def values(self) -> Column:
        """Return the model input as an array; an unknown or null league is encoded as all zeros."""
        league = col("league_name")
        indicators = transform(
            self._known_leagues(),
            lambda known_league: known_league.eqNullSafe(league).cast("double"),
        )
        return concat(array(*self.features), indicators)

    def vector(self) -> Column:
        """Return the model input as the ``features`` vector that MLlib expects."""
        return array_to_vector(self.values()).alias("features")

    def _known_leagues(self) -> Column:
        return lit(list(self.leagues)).cast("array<string>")


def is_before(cutoff: dt.date) -> Column:
    """Return whether the match was played before ``cutoff``."""
    return col("match_date") < cutoff.isoformat()


def split_by_date(
    df: DataFrame, cutoff: dt.date = TEST_START
) -> tuple[DataFrame, DataFrame]:
    """Split into the rows before ``cutoff`` and those on or after it."""
    return df.filter(is_before(cutoff)), df.filter(~is_before(cutoff))


def split_name(test_start: dt.date = TEST_START) -> Column:
    """Return ``train`` for matches before ``test_start`` and ``test`` otherwise."""
    return when(is_before(test_start), "train").otherwise("test").alias("split_name")


def home_win_label() -> Column:
    """Return the binary label: 1 for a home win and 0 for an away win."""
    return HOME.won().cast("int").alias("label")


def class_weight(class_counts: Mapping[str, int]) -> Column:
    """Return balanced class weights: each result has the same total, and the mean weight is 1."""
    total = sum(class_counts.values())
    weight = lit(None).cast("double")
    for result, count in class_counts.items():
        balanced_weight = total / (len(class_counts) * count)
        weight = when(col("ftr") == result, balanced_weight).otherwise(weight)
    return weight


def materialize_features(
    table: FeatureTable, condition: Column, *extra_columns: str
) -> FeatureTable:
    """Materialize the rows matching ``condition`` so that repeated passes do not recompute them.

    The filter is applied after feature computation, so dropped rows still count as match history.
    """
    filtered_df = table.rows.filter(condition).select(
        *MATCH_FACTS, *extra_columns, *table.names
    )
    return FeatureTable(materialize(filtered_df, "features"), table.names)


def build_weighted_split(
    table: FeatureTable, test_start: dt.date = TEST_START
) -> DataFrame:
    """Assign decisive matches to train or test, with balanced class weights on training rows."""
    decisive_df = table.rows.filter(is_decisive()).select(
        "match_id", "match_date", "ftr"
    )
    matches = materialize(decisive_df, "decisive-matches")
    weight = class_weight(
        dict(matches.filter(is_before(test_start)).groupBy("ftr").count().collect())
    )
    return matches.select(
        "*",
        split_name(test_start),
        when(is_before(test_start), weight).alias("class_weight"),
    )


def encoded(table: FeatureTable, test_start: dt.date = TEST_START) -> DataFrame:
    """Encode decisive matches numerically, fitting the league encoding on the training set."""
    decisive_df = materialize_features(table, is_decisive()).rows
    encoding = Encoding.learn(decisive_df.filter(is_before(test_start)), table.names)
    return decisive_df.select(
        "match_id",
        split_name(test_start),
        home_win_label(),
        encoding.league_index().alias("league_index"),
        encoding.values().alias("features"),
    )


def compute_feature_drift(
    table: FeatureTable, test_start: dt.date = TEST_START
) -> DataFrame:
    """Compute each feature's mean shift from train to test, in training standard deviations."""
    values = table.rows.filter(is_decisive()).select(
        is_before(test_start).alias("is_training"),
        posexplode(array(*table.names)).alias("place", "value"),
    )
    train_value = when(col("is_training"), col("value"))
    test_value = when(~col("is_training"), col("value"))
    feature_stats = values.groupBy("place").agg(
        avg(train_value).alias("train_mean"),
        avg(test_value).alias("test_mean"),
        stddev_pop(train_value).alias("train_std"),
        stddev_pop(test_value).alias("test_std"),
    )
    shift = (col("test_mean") - col("train_mean")) / col("train_std")
    return (
        small_table(
            values.sparkSession, "place int, feature string", enumerate(table.names)
        )
        .join(feature_stats, "place", "left")
        .withColumn("mean_shift", when(col("train_std") >= MIN_STDDEV, shift))
        .drop("place")
    )

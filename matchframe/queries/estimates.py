"""Single-pass approximate queries for distinct counts, quantiles and frequent fixtures."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import sketches
from matchframe.sources.tables import read_history, read_table


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct teams, pairs and referees per league and year, per league and overall."""
    return sketches.approx_distinct_keys(read_history(spark, data_dir))


def approx_statistic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of goals, shots, corners and attendance per match in each league."""
    return sketches.approx_statistic_quantiles(read_history(spark, data_dir))


def approx_frequent_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most requested pairings, whose predictions are worth precomputing."""
    return sketches.approx_frequent_fixtures(read_table(spark, data_dir, "fixtures"))

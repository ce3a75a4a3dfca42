"""Data quality checks on the cleaned table: duplicates, inconsistencies and team name variants."""

from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lower,
    min_by,
    pandas_udf,
    size,
    struct,
    trim,
    when,
    xxhash64,
)

from matchframe.functions.results import (
    RESULTS,
    SIDES,
    has_both_teams,
    has_result,
    result_from_score,
    explode_sides,
)
from matchframe.operators.keyed import lookup
from matchframe.schema import MATCH_KEY
from matchframe.sources.workspace import materialize

STATUS_KEPT = "kept"


def duplicate_matches(matches: DataFrame) -> DataFrame:
    """Find duplicated matches and flag those whose records have conflicting outcomes."""
    outcome = struct("fthg", "ftag", "ftr")
    # Duplicates are rare, so find candidates by counting key hashes before the full aggregation.
    hashed = matches.where(has_both_teams()).withColumn("_digest", xxhash64(*MATCH_KEY))
    duplicate_hashes = (
        hashed.groupBy("_digest").count().where(col("count") > 1).select("_digest")
    )
    return (
        lookup(hashed, duplicate_hashes, ["_digest"], "left_semi")
        .groupBy(*MATCH_KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct("source_file").alias("file_count"),
            F.min("match_id").alias("first_match_id"),
            F.max("match_id").alias("last_match_id"),
            (F.min(outcome) != F.max(outcome)).alias("is_conflicting"),
        )
        .where(col("copies") > 1)
    )


def consistency_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition; a comparison with null is not a violation."""
    fthg, ftag, hthg, htag = map(col, ("fthg", "ftag", "hthg", "htag"))
    return {
        "missing_team": ~has_both_teams(),
        "same_team": col("home_team") == col("away_team"),
        "missing_score": fthg.isNull() | ftag.isNull(),
        "unknown_result": col("ftr").isNull() | ~has_result(),
        "result_mismatch": _contradicts_score(col("ftr"), fthg, ftag),
        "half_time_mismatch": _contradicts_score(col("htr"), hthg, htag),
        "half_time_exceeds": (hthg > fthg) | (htag > ftag),
        "shots_mismatch": expr("hst > home_shots or ast > away_shots"),
    }


def inconsistent_matches(matches: DataFrame) -> DataFrame:
    """Return matches that violate :func:`consistency_rules`, naming the rules in ``broken_rules``."""
    invalid_matches = matches.where(reduce(or_, consistency_rules().values()))
    return invalid_matches.withColumn("broken_rules", _broken_rules())


def team_name_variants(matches: DataFrame) -> DataFrame:
    """Find team names that differ only in case, leading or trailing spaces, or Unicode form.

    Each variant is mapped to the most frequent spelling, in ``usual_team``.
    """

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    spellings = materialize(
        matches.select(explode_sides())
        .where(col("team").isNotNull())
        .groupBy("team")
        .agg(count("*").alias("appearances"))
        .select(
            "team", lower(trim(normalize_nfc("team"))).alias("name_key"), "appearances"
        ),
        "team-spellings",
    )
    most_frequent = min_by("team", struct(-col("appearances"), "team"))
    canonical_names = (
        spellings.groupBy("name_key")
        .agg(most_frequent.alias("usual_team"), count("*").alias("spellings"))
        .where(col("spellings") > 1)
        .drop("spellings")
    )
    return lookup(spellings, canonical_names, ["name_key"], "inner")


def repaired(matches: DataFrame) -> DataFrame:
    """Canonicalize team names and add ``status``, ``kept_match_id`` and ``reasons`` to every row.

    A row that violates a consistency rule is ``quarantined``. Among the valid rows of a match, the
    one with the highest id is ``kept`` and the rest are marked ``duplicate``.
    """
    name_mapping = materialize(
        team_name_variants(matches).select("team", "usual_team"), "usual-names"
    )
    for side in SIDES:
        joined = lookup(matches, name_mapping.toDF(side.team, "_usual"), [side.team])
        matches = joined.withColumn(side.team, coalesce("_usual", side.team)).drop(
            "_usual"
        )
    validated = matches.withColumn("reasons", _broken_rules())
    is_valid = size("reasons") == 0
    latest_ids = (
        validated.where(is_valid)
        .groupBy(*MATCH_KEY)
        .agg(F.max("match_id").alias("kept_match_id"))
    )
    is_duplicate = is_valid & (col("match_id") != col("kept_match_id"))
    status = (
        when(~is_valid, "quarantined")
        .when(is_duplicate, "duplicate")
        .otherwise(STATUS_KEPT)
    )
    return lookup(validated, latest_ids, MATCH_KEY).withColumns(
        {
            "status": status,
            "kept_match_id": when(is_valid, col("kept_match_id")),
            "reasons": when(is_duplicate, array(status)).otherwise(col("reasons")),
        }
    )


def _broken_rules() -> Column:
    violations = [
        when(is_violated, name) for name, is_violated in consistency_rules().items()
    ]
    return array_compact(array(*violations))


def _contradicts_score(
    result: Column, home_goals: Column, away_goals: Column
) -> Column:
    return result.isin(*RESULTS) & (result != result_from_score(home_goals, away_goals))

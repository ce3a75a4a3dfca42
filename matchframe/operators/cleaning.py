"""Parse and validate raw string records, and audit which rows were removed and why."""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    transform,
    when,
)

from matchframe.functions.parsing import (
    MISSING_TOKENS,
    with_pushdown_barrier,
    parse_count,
    parse_date,
)
from matchframe.schema import LINEAGE_COLUMNS, MATCH_COLUMNS, MATCH_FIELDS


class DateRange(NamedTuple):
    """An inclusive range of match dates to keep during cleaning."""

    first_day: dt.date
    last_day: dt.date

    def includes(self, match_date: Column) -> Column:
        """Return whether ``match_date`` is within the range; false for null."""
        return match_date.isNotNull() & match_date.between(
            self.first_day.isoformat(), self.last_day.isoformat()
        )


STUDY_PERIOD = DateRange(dt.date(2005, 1, 1), dt.date(2025, 12, 31))

# A record is removed as blank if all of these columns are null.
REQUIRED_COLUMNS = ("home_team", "away_team", "fthg", "ftag")
CLEANED_COLUMNS = (*MATCH_COLUMNS, *LINEAGE_COLUMNS)
COUNT_COLUMNS = tuple(field.name for field in MATCH_FIELDS if field.type == "int")
TEXT_COLUMNS = tuple(field.name for field in MATCH_FIELDS if field.type == "string")

REMOVAL_RULES = ("no_date", "out_of_range", "blank_match")
KEPT_STATUS = "rows_kept"
CLEANING_STATUSES = (*REMOVAL_RULES, KEPT_STATUS)


def normalize_dates(raw_df: DataFrame, period: DateRange = STUDY_PERIOD) -> DataFrame:
    """Parse ``match_date``, keep the original string in ``raw_date`` and add an ``in_range`` flag."""
    renamed_df = raw_df.withColumnRenamed("match_date", "raw_date")
    return renamed_df.withColumn("match_date", parse_date(col("raw_date"))).withColumn(
        "in_range", period.includes(col("match_date"))
    )


def cast_match_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the raw match columns to their schema types. Unparseable values become null."""
    # Parse the counts as one array to keep the generated code small enough for the JVM to compile.
    counts = transform(array(*COUNT_COLUMNS), parse_count)
    parsed = struct(parse_date(col("match_date")).alias("day"), counts.alias("counts"))
    count_columns = {
        name: expr(f"_parsed.counts[{i}]") for i, name in enumerate(COUNT_COLUMNS)
    }
    return (
        raw_df.withColumn("_parsed", with_pushdown_barrier(parsed))
        .withColumns({"match_date": col("_parsed.day"), **count_columns})
        .drop("_parsed")
        .replace(list(MISSING_TOKENS), None, subset=list(TEXT_COLUMNS))
    )


def with_cleaning_status(
    raw_df: DataFrame, period: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Cast the records and set ``verdict`` to the first of :data:`CLEANING_STATUSES` that applies."""
    match_date = col("match_date")
    is_blank = expr(" and ".join(f"{name} is null" for name in REQUIRED_COLUMNS))
    status = (
        when(match_date.isNull(), "no_date")
        .when(~period.includes(match_date), "out_of_range")
        .when(is_blank, "blank_match")
        .otherwise(KEPT_STATUS)
    )
    return cast_match_columns(raw_df).withColumn("verdict", status)


def filter_valid_records(status_df: DataFrame) -> DataFrame:
    """Return the records from :func:`with_cleaning_status` that pass every cleaning rule."""
    return status_df.filter(col("verdict") == KEPT_STATUS).drop("verdict")


def clean_staged_rows(
    staged_df: DataFrame, period: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Return a fetched batch's valid, typed matches with their ``row_id``, without deduplicating."""
    return filter_valid_records(with_cleaning_status(staged_df, period)).select(
        "row_id", *CLEANED_COLUMNS
    )


def status_count_aggregates() -> list[Column]:
    """Return aggregates over :func:`with_cleaning_status`: counts per status and populated columns.

    ``filled_columns`` is a bitmask, so it can be rolled up. It has one bit for each of
    :data:`CLEANED_COLUMNS`, set if any kept row has a value in that column.
    """
    bitmask_sql = " | ".join(
        f"if({c} is null, 0L, {1 << bit}L)" for bit, c in enumerate(CLEANED_COLUMNS)
    )
    non_null_mask = when(col("verdict") == KEPT_STATUS, expr(bitmask_sql)).otherwise(0)
    return [
        *[
            count_if(col("verdict") == status).alias(status)
            for status in CLEANING_STATUSES
        ],
        bit_or(non_null_mask).alias("filled_columns"),
    ]


def rollup_count_aggregates(*extra_count_columns: str) -> list[Column]:
    """Return aggregates that roll up :func:`status_count_aggregates` and any extra count columns."""
    return [
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in (*extra_count_columns, *CLEANING_STATUSES)
        ],
        coalesce(bit_or("filled_columns"), lit(0)).alias("filled_columns"),
    ]


def get_empty_columns(non_null_mask: int) -> list[str]:
    """Return the columns whose bit is not set in a ``filled_columns`` bitmask."""
    return [
        name for bit, name in enumerate(CLEANED_COLUMNS) if not non_null_mask >> bit & 1
    ]


def build_cleaning_audit(
    raw_df: DataFrame, period: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Count the rows removed by each rule and the rows and columns kept, per league and overall.

    The overall row has a null ``league_name``.
    """
    per_league_df = (
        with_cleaning_status(raw_df, period)
        .groupBy("league_name")
        .agg(*status_count_aggregates())
    )
    overall_df = per_league_df.agg(*rollup_count_aggregates())
    return per_league_df.unionByName(overall_df, allowMissingColumns=True).select(
        "league_name",
        sum(map(col, CLEANING_STATUSES)).alias("rows_in"),
        *CLEANING_STATUSES,
        bit_count("filled_columns").alias("columns_kept"),
    )


def compute_column_completeness(matches: DataFrame) -> DataFrame:
    """Count the null and non-null values in each of :data:`CLEANED_COLUMNS` in a single pass."""
    non_null_counts = [count(name).alias(name) for name in CLEANED_COLUMNS]
    counts_df = matches.agg(count("*").alias("_rows"), *non_null_counts)
    return counts_df.unpivot(
        "_rows", list(CLEANED_COLUMNS), "column_name", "filled_rows"
    ).select(
        "column_name",
        "filled_rows",
        (col("_rows") - col("filled_rows")).alias("null_rows"),
        (col("filled_rows") == 0).alias("is_dropped"),
    )

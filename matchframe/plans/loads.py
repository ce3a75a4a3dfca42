"""Incremental loads of staged rows into a stored match table.

Each load is atomic and idempotent, and writes only the rows it changes.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from matchframe.functions.results import has_both_teams
from matchframe.operators.cleaning import CLEANED_COLUMNS, clean_staged_rows
from matchframe.operators.keyed import last_per_key
from matchframe.schema import FILE_KEY, MATCH_KEY
from matchframe.session import run_concurrently
from matchframe.sources import filesystem
from matchframe.sources.matches import with_all_columns
from matchframe.sources.stored_table import StoredTable
from matchframe.sources.workspace import materialized

# Lineage columns: a row's source table and its match_id, line_no or row_id in that table.
ORIGIN_KEY = ("origin", "origin_id")


class StoredFromHistory(Protocol):
    """A stored table that is initialized from match history and then updated incrementally."""

    table: StoredTable

    def store(self, history: DataFrame) -> None:
        """Initialize the table from ``history``."""


class FileOverwriteTable:
    """A stored match table in which a redelivered file overwrites all of its existing rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = StoredTable(spark, filesystem.join(folder, "matches"), FILE_KEY)

    def store(self, history: DataFrame) -> None:
        """Initialize the table from ``history``."""
        self.table.write(_prepare_history(history))

    def load(self, staged: DataFrame) -> None:
        """Overwrite the rows of every file in ``staged``, even if the file has no valid rows."""
        self.table.replace(
            _prepare_staged_batch(staged), removed=staged.select(*FILE_KEY).distinct()
        )


class MatchUpsertTable:
    """A stored match table keyed by league, date and teams, with a separate quarantine table.

    Rows with a missing team have an incomplete match key, so they are quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.table = StoredTable(spark, filesystem.join(folder, "matches"), MATCH_KEY)
        self.quarantine = StoredTable(
            spark, filesystem.join(folder, "quarantine"), (*FILE_KEY, *ORIGIN_KEY)
        )

    def store(self, history: DataFrame) -> None:
        """Initialize from ``history``, deduplicating matches by keeping the highest source ID."""
        history_df = _prepare_history(history)
        deduplicated_df = _deduplicate_matches(history_df).withColumn(
            "change_kind", lit("kept")
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.quarantine.write(history_df.filter(~has_both_teams())),
                lambda: self.table.write(deduplicated_df),
            ],
        )

    def upsert(self, staged: DataFrame) -> None:
        """Upsert a batch. Each match's highest ``row_id`` supplies all values, including nulls."""
        with materialized(_prepare_staged_batch(staged), "cleaned-batch") as batch_df:
            run_concurrently(
                self.spark,
                [
                    lambda: self.quarantine.replace(batch_df.filter(~has_both_teams())),
                    lambda: self.table.replace(self._merged(batch_df)),
                ],
            )

    def _merged(self, batch_df: DataFrame) -> DataFrame:
        batch_keys = batch_df.select(*MATCH_KEY).distinct()
        existing_df = self.table.read().join(batch_keys, list(MATCH_KEY), "left_semi")
        origin = struct(*ORIGIN_KEY)
        lineage_df = existing_df.select(
            *MATCH_KEY, origin.alias("stored_origin"), "change_kind"
        )
        change_kind = (
            when(col("stored_origin").isNull(), "inserted")
            .when(col("stored_origin") == origin, col("change_kind"))
            .otherwise("updated")
        )
        merged_df = _deduplicate_matches(batch_df).join(
            lineage_df, list(MATCH_KEY), "left"
        )
        return merged_df.withColumn("change_kind", change_kind)


def _prepare_history(history: DataFrame) -> DataFrame:
    id_column = "line_no" if "line_no" in history.columns else "match_id"
    return _with_origin(with_all_columns(history), "history", id_column)


def _prepare_staged_batch(staged: DataFrame) -> DataFrame:
    return _with_origin(clean_staged_rows(staged), "staged", "row_id")


def _with_origin(df: DataFrame, origin: str, id_column: str) -> DataFrame:
    return df.select(
        lit(origin).alias("origin"), col(id_column).alias("origin_id"), *CLEANED_COLUMNS
    )


def _deduplicate_matches(df: DataFrame) -> DataFrame:
    return last_per_key(df.filter(has_both_teams()), MATCH_KEY, ["origin_id"])

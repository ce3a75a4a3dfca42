"""Jobs that clean season files or a staged batch into a match table."""

import logging
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if, when

from matchframe.operators import cleaning, season_files
from matchframe.operators.cleaning import (
    KEPT_STATUS,
    REMOVAL_RULES,
    STUDY_PERIOD,
    DateRange,
)
from matchframe.operators.odds import season_odds
from matchframe.operators.season_files import FILE_METADATA_COLUMNS
from matchframe.schema import MATCH_COLUMNS
from matchframe.session import run_concurrently
from matchframe.sources import filesystem
from matchframe.sources.csv_tables import write_csv
from matchframe.sources.matches import export_matches
from matchframe.sources.tables import small_table, write_table
from matchframe.sources.workspace import materialized

log = logging.getLogger(__name__)

MATCHES = "matches"
QUOTES = "quotes"
FILE_REPORT = "file_report"
LEAGUE_REPORT = "league_report"
RULE_REPORT = "rule_report"


class NoSeasonFilesError(FileNotFoundError):
    """Raised when no records could be loaded from any season file."""


@dataclass(frozen=True)
class CleaningSummary:
    """Summary of the data kept and removed by a :func:`preprocess` run."""

    matches_path: str
    rows_per_league: dict[str, int]
    rows_removed: dict[str, int]
    columns_removed: list[str]
    missing_leagues: list[str]
    files_loaded: int
    files_skipped: int


def preprocess(
    files: DataFrame,
    leagues: DataFrame,
    output_dir: str,
    period: DateRange = STUDY_PERIOD,
) -> CleaningSummary:
    """Clean the leagues' season files into one table, overwriting any existing output.

    Writes four CSV tables to ``output_dir``: ``matches`` (sorted by date, with all-null columns
    dropped), ``file_report``, ``league_report`` and ``rule_report``. Missing folders and files
    with no records are reported and skipped. If no file loads, no output is written and
    :class:`NoSeasonFilesError` is raised. The files are read and parsed once.
    """
    spark = files.sparkSession
    with (
        materialized(_classify_lines(files, leagues, period), "judged-lines") as lines,
        materialized(_file_counts(lines), "file-counts") as file_counts,
    ):
        league_counts = _league_counts(file_counts, leagues)
        league_rows = league_counts.collect()
        summary = _summarize(league_rows, filesystem.join(output_dir, MATCHES))
        _log_summary(summary)
        if summary.files_loaded == 0:
            raise NoSeasonFilesError(
                "No season file could be loaded, so nothing was written"
            )

        def write_report(name: str, df: DataFrame, sort_column: str) -> None:
            write_csv(
                df.drop("filled_columns"),
                filesystem.join(output_dir, name),
                [sort_column],
            )

        columns = [
            name
            for name in cleaning.CLEANED_COLUMNS
            if name not in summary.columns_removed
        ]
        matches = cleaning.filter_valid_records(lines).select(*columns, "line_no")
        league_report = small_table(spark, league_counts.schema, league_rows)
        write_tasks = [
            partial(export_matches, matches, summary.matches_path),
            partial(write_report, FILE_REPORT, file_counts, "file_path"),
            partial(write_report, LEAGUE_REPORT, league_report, "league_name"),
            partial(write_report, RULE_REPORT, _rule_report(spark, summary), "step"),
        ]
        run_concurrently(spark, write_tasks)
    return summary


def load_odds(
    files: DataFrame,
    leagues: DataFrame,
    output_dir: str,
    period: DateRange = STUDY_PERIOD,
) -> DataFrame:
    """Write and return the ``quotes`` Parquet table, which joins to ``matches`` by file line."""
    return write_table(
        season_odds(files, leagues, period), filesystem.join(output_dir, QUOTES)
    )


def write_without_empty_columns(
    staged: DataFrame, output_dir: str, period: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Clean a staged batch into the ``matches`` Parquet table, dropping all-null columns.

    Returns each column's completeness and whether it was dropped.
    """
    with materialized(
        cleaning.clean_staged_rows(staged, period), "cleaned-batch"
    ) as matches:
        completeness = cleaning.compute_column_completeness(matches)
        column_stats = completeness.collect()
        empty_columns = [
            row["column_name"] for row in column_stats if row["is_dropped"]
        ]
        write_table(matches.drop(*empty_columns), filesystem.join(output_dir, MATCHES))
    return small_table(staged.sparkSession, completeness.schema, column_stats)


def _classify_lines(
    files: DataFrame, leagues: DataFrame, period: DateRange
) -> DataFrame:
    """Return all data lines with typed match columns. ``verdict`` is null unless the line loads."""
    lines = season_files.with_match_fields(
        season_files.parse_data_lines(files, leagues), as_written=True
    )
    cleaning_status = when(season_files.is_record(), col("verdict")).alias("verdict")
    return cleaning.with_cleaning_status(lines, period).select(
        *FILE_METADATA_COLUMNS, "line_no", "line_width", cleaning_status, *MATCH_COLUMNS
    )


def _file_counts(lines: DataFrame) -> DataFrame:
    counts = season_files.line_counts(lines, *cleaning.status_count_aggregates())
    return counts.withColumn("status", season_files.file_status())


def _league_counts(file_counts: DataFrame, leagues: DataFrame) -> DataFrame:
    """Roll up file counts to one row per configured league, including leagues with no files."""
    counts = file_counts.groupBy("league_name").agg(
        count_if(col("status") == "loaded").alias("files_loaded"),
        count_if(col("status") == "skipped").alias("files_skipped"),
        *cleaning.rollup_count_aggregates("rows_read", "rows_too_wide"),
    )
    return (
        leagues.select("league_name", "folder")
        .join(counts, "league_name", "left")
        .withColumn("is_missing", col("files_loaded").isNull())
        .fillna(0)
    )


def _summarize(league_rows: list[Row], matches_path: str) -> CleaningSummary:
    def total(column: str) -> int:
        return sum(row[column] for row in league_rows)

    non_empty_mask = reduce(or_, (row["filled_columns"] for row in league_rows), 0)
    return CleaningSummary(
        matches_path=matches_path,
        rows_per_league={
            row["league_name"]: row[KEPT_STATUS]
            for row in sorted(league_rows)
            if row[KEPT_STATUS]
        },
        rows_removed={rule: total(rule) for rule in ("rows_too_wide", *REMOVAL_RULES)},
        # Keep the full schema for an empty table so that downstream stages can still read it.
        columns_removed=(
            cleaning.get_empty_columns(non_empty_mask) if total(KEPT_STATUS) else []
        ),
        missing_leagues=sorted(
            row["league_name"] for row in league_rows if row["is_missing"]
        ),
        files_loaded=total("files_loaded"),
        files_skipped=total("files_skipped"),
    )


def _rule_report(spark: SparkSession, summary: CleaningSummary) -> DataFrame:
    removals = [
        *[(rule, row_count, None) for rule, row_count in summary.rows_removed.items()],
        *[("empty_column", 0, column) for column in summary.columns_removed],
    ]
    return small_table(
        spark,
        "step int, rule string, rows_removed bigint, column_removed string",
        [(step, *removal) for step, removal in enumerate(removals, start=1)],
    )


def _log_summary(summary: CleaningSummary) -> None:
    if summary.missing_leagues:
        log.warning(
            "No folder or no season file for: %s", ", ".join(summary.missing_leagues)
        )
    if summary.files_skipped:
        log.warning("Skipped %d empty or unreadable files", summary.files_skipped)
    log.info(
        "Loaded %d files; rows removed: %s", summary.files_loaded, summary.rows_removed
    )
    log.info("Columns removed for having no value: %s", summary.columns_removed)
    log.info("Rows kept per league: %s", summary.rows_per_league)

"""Streaming ingestion and cleaning of season files."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchframe.operators.season_files import parse_cleaned_records
from matchframe.schema import CLEANED_RECORD_SCHEMA
from matchframe.sources import filesystem
from matchframe.sources.season_folders import SeasonFolders
from matchframe.streaming import sinks

RENAMED_FILES = "renamed_files"
HIDDEN_FILE_POLL_SECONDS = 10


def start_ingest(
    files_df: DataFrame,
    leagues_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the matches from each new file to a table; files without matches add no rows."""
    return sinks.append_rows(
        parse_cleaned_records(files_df, leagues_df), output_dir, interval
    )


def poll_folders(
    root: str,
    leagues_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
    poll_seconds: float = HIDDEN_FILE_POLL_SECONDS,
) -> Iterator[StreamingQuery]:
    """Ingest the league folders under ``root``, yielding the query after each poll until it ends.

    Each poll stages new hidden files, which Spark would otherwise skip. Closing the iterator
    stops the query.
    """
    folders = SeasonFolders.of(leagues_df, root)
    staging_dir = filesystem.join(output_dir, RENAMED_FILES)
    folders.copy_hidden_files(staging_dir)
    query = start_ingest(folders.stream(staging_dir), leagues_df, output_dir, interval)
    try:
        while not query.awaitTermination(poll_seconds):
            folders.copy_hidden_files(staging_dir)
            yield query
    finally:
        query.stop()


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the matches ingested so far."""
    return sinks.read_appended_rows(spark, output_dir, CLEANED_RECORD_SCHEMA)

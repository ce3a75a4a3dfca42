"""Ingestion and cleaning of season files and staged rows, plus the end-to-end pipelines."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import cleaning, season_files
from matchframe.plans import end_to_end, publish, source_layout
from matchframe.plans.preprocess import (
    MATCHES,
    NoSeasonFilesError,
    load_odds,
    preprocess,
    write_without_empty_columns,
)
from matchframe.plans.quarantine import quarantine_malformed_lines
from matchframe.schema import (
    CLEANED_RECORD_SCHEMA,
    LINE_KEY,
    MATCH_FIELDS,
    RECORD_COLUMNS,
    MatchField,
    schema_ddl,
)
from matchframe.sources import filesystem
from matchframe.sources.csv_tables import read_csv, to_raw_records
from matchframe.sources.matches import (
    export_matches,
    load_export,
    load_matches,
    with_all_columns,
)
from matchframe.sources.tables import (
    history_path,
    read_history,
    read_table,
    small_table,
)
from matchframe.sources.workspace import new_output_folder


def preprocess_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the season files, write them as one CSV table and read the matches back."""
    try:
        summary = preprocess(
            *_read_files_and_leagues(spark, data_dir),
            new_output_folder(spark, "cleaned"),
        )
    except NoSeasonFilesError:
        return small_table(spark, CLEANED_RECORD_SCHEMA)
    matches = load_matches(spark, summary.matches_path, required=LINE_KEY)
    return with_all_columns(matches).select(*RECORD_COLUMNS)


def files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reports and chart tables from the season files and return the report measures."""
    output_dir = new_output_folder(spark, "reporting")
    try:
        end_to_end.files_to_reports(
            *_read_files_and_leagues(spark, data_dir), output_dir
        )
    except NoSeasonFilesError:
        return small_table(spark, publish.MEASURES_SCHEMA)
    return publish.read_reports(spark, filesystem.join(output_dir, end_to_end.REPORTS))


def files_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model bundle from the season files and return its holdout predictions."""
    match_cols = ("match_date", "home_team", "away_team", "ftr")
    output_dir = new_output_folder(spark, "modelling")
    try:
        result = end_to_end.files_to_predictions(
            *_read_files_and_leagues(spark, data_dir), output_dir
        )
    except NoSeasonFilesError:
        schema = f"{schema_ddl(*LINE_KEY, *match_cols)}, pred string, p_home double, p_away double"
        return small_table(spark, schema)
    return result.predictions.select(
        "match_id.*", *match_cols, "pred", "p_home", "p_away"
    )


def csv_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every season file record as text, with its league, file and line number."""
    return season_files.parse_text_records(*_read_files_and_leagues(spark, data_dir))


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status, encoding and row count of each input file."""
    return season_files.file_row_counts(*_read_files_and_leagues(spark, data_dir))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return lines whose field count differs from the header's."""
    output_dir = new_output_folder(spark, "quarantine")
    return quarantine_malformed_lines(
        *_read_files_and_leagues(spark, data_dir), output_dir
    )


def header_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the file coverage and completeness of every column found in the season files."""
    return season_files.header_union(*_read_files_and_leagues(spark, data_dir))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's raw date, parsed date and whether it is in the study period."""
    normalized_df = cleaning.normalize_dates(read_table(spark, data_dir, "staged_rows"))
    return normalized_df.select("row_id", "raw_date", "match_date", "in_range")


NORMALIZE_DATES_SQL = r"""
SELECT row_id, raw_date, match_date,
       coalesce(match_date BETWEEN DATE '2005-01-01' AND DATE '2025-12-31', false) AS in_range
FROM (
    SELECT *, CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN try(make_date(n[1], n[2], n[3]))
        WHEN regexp_full_match(text, '\d\d?(/\d\d?/|-\d\d?-)\d{4}')
            THEN try(make_date(n[3], n[2], n[1]))
        WHEN regexp_full_match(text, '\d\d?(/\d\d?/|-\d\d?-)\d\d')
            THEN try(make_date(n[3] + if(n[3] <= 50, 2000, 1900), n[2], n[1]))
    END AS match_date
    FROM (
        SELECT row_id, match_date AS raw_date,
               regexp_replace(match_date, '^\s+|\s+$', '', 'g') AS text,
               try_cast(regexp_extract_all(match_date, '\d+') AS BIGINT[]) AS n
        FROM staged_rows
    )
)
"""


def _cleaned_sql(field: MatchField) -> str:
    raw_col = f"s.{field.name}"
    conversions = {
        "date": "d.match_date",
        "int": rf"try_cast(regexp_extract({raw_col}, '^(\d{{1,9}})(\.0)?$', 1) AS INT)",
        "string": f"if({raw_col} IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, {raw_col})",
    }
    return f"{conversions[field.type]} AS {field.name}"


def clean_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter staged rows to matches in the study period and cast them to their target types."""
    return cleaning.clean_staged_rows(read_table(spark, data_dir, "staged_rows"))


CLEAN_STAGED_ROWS_SQL = f"""
SELECT * FROM (
    SELECT row_id, {", ".join(map(_cleaned_sql, MATCH_FIELDS))}, source_file, league_name
    FROM staged_rows s JOIN ({NORMALIZE_DATES_SQL}) d USING (row_id) WHERE in_range
)
WHERE home_team IS NOT NULL OR away_team IS NOT NULL OR fthg IS NOT NULL OR ftag IS NOT NULL
"""


def empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned staged rows without all-null columns and return per-column null stats."""
    staged_df = read_table(spark, data_dir, "staged_rows")
    return write_without_empty_columns(staged_df, new_output_folder(spark, "cleaned"))


_FILLED_SQL = (
    "[" + ", ".join(f"count(kept.{name})" for name in cleaning.CLEANED_COLUMNS) + "]"
)

EMPTY_COLUMNS_SQL = f"""
SELECT column_name, filled_rows, total - filled_rows AS null_rows, filled_rows = 0 AS is_dropped
FROM (
    SELECT unnest({list(cleaning.CLEANED_COLUMNS)}) AS column_name,
           unnest({_FILLED_SQL}) AS filled_rows, count(*) AS total
    FROM ({CLEAN_STAGED_ROWS_SQL}) kept
)
"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows dropped by each cleaning rule and rows retained, per league and overall."""
    return cleaning.build_cleaning_audit(read_table(spark, data_dir, "staged_rows"))


CLEANING_AUDIT_SQL = f"""
SELECT s.league_name, count(*) AS rows_in, count(*) - count(d.match_date) AS no_date,
       count(d.match_date) FILTER (NOT in_range) AS out_of_range,
       count(*) FILTER (in_range) - count(kept.row_id) AS blank_match,
       count(kept.row_id) AS rows_kept,
       len([n FOR n IN {_FILLED_SQL} IF n > 0])::INT AS columns_kept
FROM staged_rows s
JOIN ({NORMALIZE_DATES_SQL}) d ON d.row_id = s.row_id
LEFT JOIN ({CLEAN_STAGED_ROWS_SQL}) kept ON kept.row_id = s.row_id
GROUP BY ROLLUP (s.league_name)
"""


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the matches to CSV in chronological order and read them back with row numbers."""
    path = filesystem.join(new_output_folder(spark, "export"), "matches")
    export_matches(read_history(spark, data_dir), path)
    return load_export(spark, path).select(
        "match_id", "row_position", *cleaning.CLEANED_COLUMNS
    )


EXPORT_HISTORY_CSV_SQL = """
SELECT match_id, row_number() OVER (ORDER BY match_date, match_id) AS row_position,
       * EXCLUDE (match_id) REPLACE (
           nullif(division, '') AS division, nullif(home_team, '') AS home_team,
           nullif(away_team, '') AS away_team, nullif(ftr, '') AS ftr, nullif(htr, '') AS htr,
           nullif(referee, '') AS referee, nullif(source_file, '') AS source_file,
           nullif(league_name, '') AS league_name)
FROM match_history
"""


def publish_source_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matches to CSV with the source column names and return the written records."""
    output_dir = new_output_folder(spark, "source-layout")
    source_layout.publish_source_layout(spark, history_path(data_dir), output_dir)
    published_df = read_csv(
        spark, filesystem.join(output_dir, MATCHES), "Published matches", large=True
    )
    return to_raw_records(published_df)


def load_season_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, write and return each bookmaker's match result odds from the season files."""
    return load_odds(
        *_read_files_and_leagues(spark, data_dir), new_output_folder(spark, "odds")
    )


def _read_files_and_leagues(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "season_files"), read_table(
        spark, data_dir, "leagues"
    )

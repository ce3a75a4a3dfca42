"""Load and export the cleaned match table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from matchframe.schema import (
    COLUMN_TYPES,
    LINE_KEY,
    LINEAGE_FIELDS,
    MATCH_FIELDS,
    MATCH_ORDER,
)
from matchframe.sources.csv_tables import (
    contains_csv,
    read_csv,
    with_row_position,
    write_csv,
)
from matchframe.sources.tables import read_parquet

REQUIRED_COLUMNS = ("match_date", "ftr")

_NAMES_BY_HEADER = {field.header: field.name for field in MATCH_FIELDS + LINEAGE_FIELDS}
_HEADERS_BY_NAME = {name: header for header, name in _NAMES_BY_HEADER.items()} | {
    "pred": "pred"
}
_PARQUET_POSITION_COLUMNS = ("_metadata.file_path", "_metadata.row_index")
_TABLE_DESCRIPTION = "Cleaned match table"


def export_matches(matches: DataFrame, path: str) -> None:
    """Overwrite the CSV table at ``path`` with the matches in chronological order.

    Both empty strings and nulls are written as empty fields. A composite ``match_id`` generated
    by :func:`load_matches` is used for sorting but is not written.
    """
    tiebreakers = ["match_id"] if "match_id" in matches.columns else list(LINE_KEY)
    is_composite = dict(matches.dtypes).get("match_id", "").startswith("struct")
    columns = (matches.drop("match_id") if is_composite else matches).columns
    write_csv(matches.replace("", None), path, ["match_date", *tiebreakers], columns)


def export_with_source_headers(
    df: DataFrame, path: str, columns: Sequence[str]
) -> None:
    """Export ``columns`` like :func:`export_matches`, renamed to their season file headers."""
    aliased_columns = [col(name).alias(_HEADERS_BY_NAME[name]) for name in columns]
    write_csv(df.replace("", None), path, MATCH_ORDER, aliased_columns)


def load_matches(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = REQUIRED_COLUMNS,
    ordered: bool = True,
) -> DataFrame:
    """Read a cleaned match table from Parquet or CSV; raise if it or a required column is missing.

    Tables cleaned from season files have no ``match_id``, so one is generated. It orders same-day
    matches by league, file and line number, or by row position if there are no line numbers.
    Pass ``ordered=False`` to skip this step when ordering is not needed.
    """
    if contains_csv(spark, path):
        raw_df = read_csv(spark, path, _TABLE_DESCRIPTION, large=True)
        if ordered and not {"match_id", "line_no"} & set(raw_df.columns):
            raw_df = with_row_position(raw_df, "match_id")
        matches = _validate_required_columns(_cast_columns(raw_df), path, required)
    else:
        matches = _validate_required_columns(
            read_parquet(spark, path, _TABLE_DESCRIPTION), path, required
        )
    return _with_match_id(matches) if ordered else matches


def load_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`export_matches`, adding each row's number as ``row_position``."""
    raw_df = with_row_position(read_csv(spark, path, "Match export", large=True))
    return _validate_required_columns(_cast_columns(raw_df), path, REQUIRED_COLUMNS)


def with_all_columns(matches: DataFrame) -> DataFrame:
    """Restore, as typed nulls, the match columns that were dropped for being empty."""
    missing_fields = [
        field for field in MATCH_FIELDS if field.name not in matches.columns
    ]
    return matches.withColumns(
        {field.name: lit(None).cast(field.type) for field in missing_fields}
    )


def _cast_columns(raw_df: DataFrame) -> DataFrame:
    """Rename any season file headers to canonical names and cast columns to their schema types."""
    renamed_df = raw_df.toDF(
        *[_NAMES_BY_HEADER.get(name, name) for name in raw_df.columns]
    )
    columns_to_cast = [
        name
        for name in renamed_df.columns
        if COLUMN_TYPES.get(name, "string") != "string"
    ]
    # Other tools write integers as floats (e.g. 2.0) in columns that contain nulls.
    return renamed_df.withColumns(
        {
            n: expr(f"cast(substring_index({n}, '.', 1) as {COLUMN_TYPES[n]})")
            for n in columns_to_cast
        }
    )


def _validate_required_columns(
    matches: DataFrame, path: str, required: Sequence[str]
) -> DataFrame:
    missing = [name for name in required if name not in matches.columns]
    if missing:
        raise ValueError(
            f"{_TABLE_DESCRIPTION} at {path} lacks the column(s) {', '.join(missing)}"
        )
    return matches


def _with_match_id(matches: DataFrame) -> DataFrame:
    if "match_id" in matches.columns:
        return matches
    position_columns = (
        LINE_KEY if "line_no" in matches.columns else _PARQUET_POSITION_COLUMNS
    )
    return matches.withColumn("match_id", struct(*position_columns))

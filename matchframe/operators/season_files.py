"""Parse raw season files into records, using each file's own header and encoding.

``files`` has one row per file, with ``file_path`` and ``file_bytes``, and may contain a second row
for a file without its bytes. ``leagues`` maps each ``folder`` to a ``league_name``. Spark's CSV
reader is unsuitable here: it applies one header and one encoding to all files, and cannot
distinguish lines with too many fields from lines with too few.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    decode,
    element_at,
    exists,
    explode,
    expr,
    get,
    greatest,
    inline_outer,
    is_valid_utf8,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    replace,
    sequence,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from matchframe.functions.parsing import (
    with_pushdown_barrier,
    split_fields,
    text_or_null,
)
from matchframe.functions.results import alias_columns
from matchframe.operators.cleaning import (
    STUDY_PERIOD,
    DateRange,
    with_cleaning_status,
    filter_valid_records,
)
from matchframe.schema import MATCH_COLUMNS, MATCH_HEADERS, RECORD_COLUMNS
from matchframe.sources.workspace import materialize

# Files are parsed in chunks of this many lines, so that a large file is distributed across tasks.
LINES_PER_CHUNK = 1_000

FILE_METADATA_COLUMNS = (
    "file_path",
    "league_name",
    "source_file",
    "encoding",
    "header_width",
)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_LEADING_BLANK_LINES = r"\A(?:[ \t]*+\r?+\n)*+"
_NOT_BLANK = r"[^ \t]"


def season_files(files: DataFrame, leagues: DataFrame) -> DataFrame:
    """Filter to ``.csv`` files located directly in a league folder and add lineage columns."""
    source_file = substring_index("file_path", "/", -1)
    folder = left("file_path", length("file_path") - length(source_file) - 1)
    return (
        files.filter(col("file_path").endswith(".csv") & col("file_path").contains("/"))
        .withColumns({"source_file": source_file, "folder": folder})
        .join(leagues.select("folder", "league_name"), "folder")
        .drop("folder")
    )


def parse_data_lines(
    files: DataFrame, leagues: DataFrame, **header_exprs: Column
) -> DataFrame:
    """Return one row per non-blank line after the header, split into ``fields``.

    Each row has :data:`FILE_METADATA_COLUMNS`, the file's ``header``, ``line_no`` (1-based, counting
    all lines), ``line_text`` and ``line_width``. A file with no data lines yields one row with null
    line columns. ``header_exprs`` adds columns derived from the header, evaluated once per chunk.
    """
    chunks = _split_into_chunks(
        _with_header(_decode_files(season_files(files, leagues)))
    )
    return (
        chunks.hint("rebalance")
        .select("*", *alias_columns(header_exprs))
        .select("*", posexplode_outer("chunk").alias("offset", "line_text"))
        .filter(col("line_text").isNull() | col("line_text").rlike(_NOT_BLANK))
        .select(
            *FILE_METADATA_COLUMNS,
            "header",
            "places",
            *header_exprs,
            (col("first_line_no") + col("offset")).cast("bigint").alias("line_no"),
            "line_text",
            with_pushdown_barrier(split_fields(col("line_text"))).alias("fields"),
        )
        .withColumn("line_width", array_size("fields"))
    )


def is_record() -> Column:
    """Check whether a :func:`parse_data_lines` row is loaded; short lines are padded with nulls."""
    return col("line_width") <= col("header_width")


def is_too_wide() -> Column:
    """Check whether a :func:`parse_data_lines` row is dropped for having too many fields."""
    return col("line_width") > col("header_width")


def with_match_fields(lines: DataFrame, as_written: bool = False) -> DataFrame:
    """Add the match columns to :func:`parse_data_lines` rows as strings, resolved by header name.

    Missing-value markers become null unless ``as_written`` is set, which leaves them to be removed
    during type casting.
    """

    def extract_field(position: Column) -> Column:
        field = try_element_at("fields", position)
        return field if as_written else text_or_null(field)

    values = transform("places", extract_field)
    columns = {
        name: expr(f"_values[{index}]") for index, name in enumerate(MATCH_COLUMNS)
    }
    return lines.withColumn("_values", values).withColumns(columns).drop("_values")


def parse_text_records(files: DataFrame, leagues: DataFrame) -> DataFrame:
    """Parse season files into string records, aligned by header name, with lineage columns."""
    records = parse_data_lines(files, leagues).filter(is_record())
    return with_match_fields(records).select(*RECORD_COLUMNS)


def parse_cleaned_records(
    files: DataFrame, leagues: DataFrame, period: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Parse a batch or stream of season files into valid, typed matches with lineage columns."""
    return filter_valid_records(
        with_cleaning_status(parse_text_records(files, leagues), period)
    )


def file_status() -> Column:
    """Return ``loaded`` if a parsed file produced any records and ``skipped`` if it produced none."""
    return when(col("rows_read") > 0, "loaded").when(col("rows_read") == 0, "skipped")


def line_counts(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count loaded and dropped lines per file, with :data:`FILE_METADATA_COLUMNS` and ``extra_aggs``."""
    is_utf8 = bool_and(col("encoding") == "utf-8")
    return lines.groupBy("file_path", "league_name", "source_file").agg(
        when(is_utf8, "utf-8").otherwise("latin-1").alias("encoding"),
        F.max("header_width").alias("header_width"),
        count_if(is_record()).alias("rows_read"),
        count_if(is_too_wide()).alias("rows_too_wide"),
        *extra_aggs,
    )


def file_row_counts(files: DataFrame, leagues: DataFrame) -> DataFrame:
    """Report the status (ignored, skipped or loaded) and row counts of every input file."""
    counts = line_counts(parse_data_lines(files, leagues))
    return (
        files.select("file_path")
        .distinct()
        .join(counts, "file_path", "left")
        .select(
            "file_path",
            coalesce(file_status(), lit("ignored")).alias("status"),
            "league_name",
            "encoding",
            "header_width",
            "rows_read",
            "rows_too_wide",
        )
    )


def malformed_lines(files: DataFrame, leagues: DataFrame) -> DataFrame:
    """Return lines whose field count differs from the header's, marked as dropped or padded."""
    return (
        parse_data_lines(files, leagues)
        .filter(col("line_width") != col("header_width"))
        .select(
            "file_path",
            "line_no",
            "header_width",
            "line_width",
            when(is_too_wide(), "dropped").otherwise("padded").alias("action"),
            "line_text",
        )
    )


def header_union(files: DataFrame, leagues: DataFrame) -> DataFrame:
    """Profile every column in the loaded files: file, league, non-null and missing row counts."""

    def is_populated(_: Column, index: Column) -> Column:
        return text_or_null(get("fields", index)).isNotNull()

    # Most records in a file populate the same columns, so pre-aggregate before exploding the names.
    fill_patterns = materialize(
        parse_data_lines(files, leagues)
        .filter(is_record())
        .withColumn("filled", F.filter("header", is_populated))
        .groupBy("league_name", "file_path", "header", "filled")
        .agg(count("*").alias("records")),
        "fill-patterns",
    )
    column_coverage = (
        fill_patterns.select("league_name", "file_path", "header")
        .distinct()
        .select("league_name", explode("header").alias("column_name"))
        .filter(col("column_name") != "")
        .groupBy("column_name")
        .agg(
            count("*").alias("file_count"),
            count_distinct("league_name").alias("league_count"),
        )
    )
    non_null_counts = (
        fill_patterns.select(explode("filled").alias("column_name"), "records")
        .groupBy("column_name")
        .agg(F.sum("records").alias("filled_rows"))
    )
    record_count = fill_patterns.select(F.sum("records")).scalar()
    return (
        column_coverage.join(non_null_counts, "column_name", "left")
        .fillna({"filled_rows": 0})
        .withColumn("missing_rows", record_count - col("filled_rows"))
        .withColumn("is_known", col("column_name").isin(*MATCH_HEADERS))
    )


def _decode_files(files: DataFrame) -> DataFrame:
    """Decode each file as UTF-8 if fully valid, falling back to Latin-1, which accepts any bytes."""
    as_utf8 = col("file_bytes").cast("string")
    without_bom = when(as_utf8.startswith(_BYTE_ORDER_MARK), substr(as_utf8, lit(2)))
    text = when(col("encoding") == "utf-8", without_bom.otherwise(as_utf8)).otherwise(
        decode("file_bytes", "ISO-8859-1")
    )
    return files.withColumn(
        "encoding", when(is_valid_utf8(as_utf8), "utf-8").otherwise("latin-1")
    ).withColumn("text", text)


def _with_header(decoded_files: DataFrame) -> DataFrame:
    """Add the header, with duplicate names blanked, and the 1-based match column positions."""
    blank_line_count = regexp_count(
        regexp_extract("text", _LEADING_BLANK_LINES, 0), lit("\n")
    )
    header_line = element_at("lines", col("header_line_no"))
    names = col("names")

    def blank_if_duplicate(name: Column, index: Column) -> Column:
        return when(array_position(names, name) == index + 1, name).otherwise("")

    def find_position(name: Column) -> Column:
        position = array_position(names, name).cast("int")
        return when(position > 0, position)

    lines = split(replace("text", lit("\r\n"), lit("\n")), "\n")
    return (
        decoded_files.withColumns(
            {"lines": lines, "header_line_no": blank_line_count + 1}
        )
        .withColumn(
            "names", when(header_line.rlike(_NOT_BLANK), split_fields(header_line))
        )
        .withColumns(
            {
                "header": transform(names, blank_if_duplicate),
                "header_width": coalesce(array_size(names), lit(0)),
                "places": transform(lit(list(MATCH_HEADERS)), find_position),
            }
        )
    )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    first_line = col("header_line_no") + 1
    last_line = array_size("lines")
    has_data = exists(
        F.slice("lines", first_line, last_line), lambda line: line.rlike(_NOT_BLANK)
    )
    chunks = transform(
        sequence(first_line, greatest(first_line, last_line), lit(LINES_PER_CHUNK)),
        lambda start: struct(
            start.alias("first_line_no"),
            F.slice("lines", start, LINES_PER_CHUNK).alias("chunk"),
        ),
    )
    return files.select(
        *FILE_METADATA_COLUMNS, "header", "places", inline_outer(when(has_data, chunks))
    )

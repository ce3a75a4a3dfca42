"""Column names and types of the tables that the library reads and writes."""

from typing import NamedTuple


class MatchField(NamedTuple):
    """A match column's season file header, canonical name and cleaned data type."""

    header: str
    name: str
    type: str


# Match columns retained after cleaning, in storage order.
MATCH_FIELDS = (
    MatchField("Div", "division", "string"),
    MatchField("Date", "match_date", "date"),
    MatchField("HomeTeam", "home_team", "string"),
    MatchField("AwayTeam", "away_team", "string"),
    MatchField("FTHG", "fthg", "int"),
    MatchField("FTAG", "ftag", "int"),
    MatchField("FTR", "ftr", "string"),
    MatchField("HTHG", "hthg", "int"),
    MatchField("HTAG", "htag", "int"),
    MatchField("HTR", "htr", "string"),
    MatchField("Attendance", "attendance", "int"),
    MatchField("Referee", "referee", "string"),
    MatchField("HS", "home_shots", "int"),
    MatchField("AS", "away_shots", "int"),
    MatchField("HST", "hst", "int"),
    MatchField("AST", "ast", "int"),
    MatchField("HHW", "hhw", "int"),
    MatchField("AHW", "ahw", "int"),
    MatchField("HC", "hc", "int"),
    MatchField("AC", "ac", "int"),
    MatchField("HF", "hf", "int"),
    MatchField("AF", "af", "int"),
    MatchField("HO", "ho", "int"),
    MatchField("AO", "ao", "int"),
    MatchField("HY", "hy", "int"),
    MatchField("AY", "ay", "int"),
    MatchField("HR", "hr", "int"),
    MatchField("AR", "ar", "int"),
)
MATCH_COLUMNS = tuple(field.name for field in MATCH_FIELDS)
MATCH_HEADERS = tuple(field.header for field in MATCH_FIELDS)

# Lineage columns that identify the source of a match.
LINEAGE_FIELDS = (
    MatchField("SourceFile", "source_file", "string"),
    MatchField("LeagueName", "league_name", "string"),
)
LINEAGE_COLUMNS = tuple(field.name for field in LINEAGE_FIELDS)

COLUMN_TYPES = {
    "match_id": "bigint",
    **{field.name: field.type for field in MATCH_FIELDS + LINEAGE_FIELDS},
    "line_no": "bigint",
}

# Chronological sort order; match_id breaks ties within a day.
MATCH_ORDER = ("match_date", "match_id")
# Natural key of a match: records that share it are duplicates.
MATCH_KEY = ("league_name", "match_date", "home_team", "away_team")
FILE_KEY = ("league_name", "source_file")
LINE_KEY = (*FILE_KEY, "line_no")
TEAM_KEY = ("league_name", "team")
LEAGUE_YEAR_KEY = ("league_name", "season_year")

# Match columns that each result feed message carries in full.
FEED_COLUMNS = (*MATCH_KEY, "fthg", "ftag", "ftr", "hst", "ast")


def schema_ddl(*columns: str) -> str:
    """Return the DDL schema string for the given match table columns."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)


# A season file record: its source location followed by its match columns.
RECORD_COLUMNS = (*LINE_KEY, *MATCH_COLUMNS)
CLEANED_RECORD_SCHEMA = schema_ddl(*RECORD_COLUMNS)

# Additional columns in staged rows: kick-off time, booking points and average odds.
STAGED_EXTRAS = ("kick_off", "hbp", "abp", "avg_h", "avg_d", "avg_a")

TABLE_SCHEMAS = {
    "leagues": "league_name string, folder string",
    "season_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "staged_rows": (
        "row_id bigint, "
        + ", ".join(
            f"{name} string" for name in (*FILE_KEY, *MATCH_COLUMNS, *STAGED_EXTRAS)
        )
    ),
    "match_history": schema_ddl("match_id", *MATCH_COLUMNS, *LINEAGE_COLUMNS),
    "result_feed": (
        "message_id bigint, match_id bigint, published_at timestamp_ntz, is_void boolean, "
        + schema_ddl(*FEED_COLUMNS)
    ),
    "match_odds": (
        "match_id bigint, bookmaker string, is_closing boolean, "
        "home_odds double, draw_odds double, away_odds double"
    ),
    "fixtures": "fixture_id bigint, home_team string, away_team string, requested_at timestamp_ntz",
}

"""Extract bookmakers' match result odds from the season files; the cleaned table omits them.

A price set is a column prefix, such as ``Avg``, that appears in a header with each of the suffixes
H, D and A. A prefix made of another price set followed by C holds that bookmaker's closing odds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    inline,
    least,
    left,
    length,
    lit,
    struct,
    transform,
    when,
)

from matchframe.operators.cleaning import (
    STUDY_PERIOD,
    DateRange,
    with_cleaning_status,
    filter_valid_records,
)
from matchframe.operators.season_files import (
    parse_data_lines,
    is_record,
    with_match_fields,
)
from matchframe.schema import LINE_KEY

ODDS_SUFFIXES = {"home_odds": "H", "draw_odds": "D", "away_odds": "A"}

_NUMBER_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def season_odds(
    files: DataFrame, leagues: DataFrame, period: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Return one row per cleaned match and price set with any odds, keyed like the cleaned table.

    Valid odds are plain decimal numbers greater than 1; any other value is parsed as null.
    """
    lines = parse_data_lines(files, leagues, price_sets=_price_sets(col("header")))
    matches = filter_valid_records(
        with_cleaning_status(with_match_fields(lines.filter(is_record())), period)
    )

    def build_quote(price_set: Column) -> Column:
        odds_cols = [
            _odds(get("fields", price_set[name])).alias(name) for name in ODDS_SUFFIXES
        ]
        bookmaker_cols = [
            price_set[name].alias(name) for name in ("bookmaker", "is_closing")
        ]
        return struct(*bookmaker_cols, *odds_cols)

    match_cols = ["match_date", "home_team", "away_team"]
    return (
        matches.select(
            *LINE_KEY, *match_cols, inline(transform("price_sets", build_quote))
        )
        .dropna(how="all", subset=list(ODDS_SUFFIXES))
        .select(*LINE_KEY, "bookmaker", "is_closing", *match_cols, *ODDS_SUFFIXES)
    )


def _price_sets(header: Column) -> Column:
    """Return each price set's bookmaker, closing flag and three zero-based field indices."""

    def drop_last_char(name: Column) -> Column:
        return left(name, length(name) - 1)

    def find_index(prefix: Column, suffix: str) -> Column:
        return array_position(header, concat(prefix, lit(suffix))).cast("int") - 1

    def is_price_set(prefix: Column) -> Column:
        return (prefix != "") & (
            least(*[find_index(prefix, s) for s in ODDS_SUFFIXES.values()]) >= 0
        )

    def build_price_set(prefix: Column) -> Column:
        is_closing = prefix.endswith("C") & is_price_set(drop_last_char(prefix))
        return struct(
            when(is_closing, drop_last_char(prefix))
            .otherwise(prefix)
            .alias("bookmaker"),
            is_closing.alias("is_closing"),
            *[
                find_index(prefix, suffix).alias(name)
                for name, suffix in ODDS_SUFFIXES.items()
            ],
        )

    prefixes = transform(
        F.filter(header, lambda name: name.endswith("H")), drop_last_char
    )
    return transform(F.filter(prefixes, is_price_set), build_price_set)


def _odds(text: Column) -> Column:
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (value > 1), value)

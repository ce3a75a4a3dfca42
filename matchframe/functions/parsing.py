"""Column expressions that parse season file text into fields, counts and dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)

# Strings that represent a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

_COUNT_PATTERN = r"\A[0-9]{1,9}(\.0)?\z"

_DAY_OR_MONTH_PATTERN = "[0-9]{1,2}"
_FULL_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_YEAR_FIRST_PATTERN = (
    f"{_FULL_YEAR_PATTERN}-{_DAY_OR_MONTH_PATTERN}-{_DAY_OR_MONTH_PATTERN}"
)
_YEAR_LAST_PATTERN = rf"{_DAY_OR_MONTH_PATTERN}(?<mark>[/-]){_DAY_OR_MONTH_PATTERN}\k<mark>(?:{_FULL_YEAR_PATTERN}|[0-9]{{2}})"
_DATE_PATTERN = rf"(?U)\A\s*+({_YEAR_FIRST_PATTERN}|{_YEAR_LAST_PATTERN})\s*+\z"

# Possessive quantifiers avoid regex recursion, so long fields cannot cause a stack overflow.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_FIELD_AFTER_COMMA_PATTERN = f',((?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*+)'
_QUOTED_FIELD_PATTERN = f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. Generator output is not inlined, which matters when the expression is expensive.
    """
    return explode(array(value))


def text_or_null(text: Column) -> Column:
    """Replace missing-value tokens with null and leave other text unchanged."""
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_count(text: Column) -> Column:
    """Parse one to nine digits, optionally followed by ``.0``, as an int; anything else is null."""
    return when(
        text.rlike(_COUNT_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def parse_date(text: Column) -> Column:
    """Parse day/month/year, day-month-year or year-month-day as a date; anything else is null.

    Surrounding whitespace is ignored. A trailing year may have two digits: 00-50 map to
    2000-2050 and 51-99 map to 1951-1999.
    """
    matched = regexp_extract(text, _DATE_PATTERN, 1)
    year_first = regexp_replace(matched, r"^(\d\d?)[/-](\d+)[/-](\d+)", "$3-$2-$1")
    expanded_2000s = regexp_replace(year_first, r"^(?=([0-4]\d|50)-)", "20")
    full_year = regexp_replace(expanded_2000s, r"^(?=\d\d-)", "19")
    return full_year.try_cast("date")


def split_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields.

    Quoted commas are not delimiters, enclosing quotes are removed and doubled quotes are unescaped.
    An unterminated quoted field extends to the end of the line.
    """
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    unquoted = transform(raw_fields, _unquote)
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    content = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)

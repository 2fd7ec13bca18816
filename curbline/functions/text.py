"""Strict parsers for fields in raw text files. Malformed values parse to null.

Spark's built-in casts and CSV reader are too permissive for a feed that has to be validated: they
accept ``1d`` and ``Infinity`` as numbers and a bare date as a timestamp, and they do not expose
the field count.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    nanvl,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import DataType

# Contents of a quoted field. Possessive quantifiers avoid regex stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD_PATTERN = rf',(?:"({_QUOTED_TEXT_PATTERN})"?)?([^,]*+)'

# Each pattern rejects input that the subsequent cast would wrongly accept.
_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[-+.0123456789eE]+"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_TIME_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{{1,6}})?"
_MONTH_FIRST_TIME_PATTERN = rf"(\d\d?)/(\d\d?)/({_YEAR_PATTERN}) (\d\d?:\d\d)"
_HOUR_KEY_PATTERN = rf"([1-9]\d?)/([1-9]\d?)/({_YEAR_PATTERN}) ([1-9]?\d:00)"


def split_on_commas(line: Column | str) -> Column:
    """Split a line on every comma, even inside quotes, preserving empty fields."""
    return split(line, ",")


def split_csv(line: Column | str) -> Column:
    """Split a CSV record using RFC 4180 quoting. An unclosed quote runs to the end of the line."""
    prefixed_line = concat(lit(","), line)
    quoted_parts = regexp_extract_all(prefixed_line, lit(_CSV_FIELD_PATTERN), 1)
    unquoted_parts = regexp_extract_all(prefixed_line, lit(_CSV_FIELD_PATTERN), 2)
    fields = zip_with(
        quoted_parts,
        unquoted_parts,
        lambda quoted, unquoted: concat(replace(quoted, lit('""'), lit('"')), unquoted),
    )
    return when(contains(line, lit('"')), fields).otherwise(split_on_commas(line))


def blank_to_null(text: Column) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse an optionally signed integer within the range of ``data_type``."""
    return _null_unless_matches(text, _INTEGER_PATTERN).try_cast(data_type)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    number = _null_unless_matches(text, _DECIMAL_PATTERN).try_cast("double")
    # number * 0 is NaN only on overflow. Unlike a CASE, this lets Spark parse the text once.
    return nanvl(number + number * 0, lit(None).cast("double"))


def parse_iso_time(text: Column) -> Column:
    """Parse a valid timestamp like ``2016-06-04 08:59:59``, with up to six fractional digits."""
    return _null_unless_matches(text, _ISO_TIME_PATTERN).try_cast("timestamp_ntz")


def parse_month_first_time(text: Column) -> Column:
    """A real time written ``6/4/2016 8:51``, with or without zero padding."""
    return _parse_month_first(text, _MONTH_FIRST_TIME_PATTERN)


def parse_hour_key(text: Column) -> Column:
    """Parse an ``hour_key`` string; null if not on the hour, zero-padded or with extra spaces."""
    return _parse_month_first(text, _HOUR_KEY_PATTERN)


def _parse_month_first(text: Column, pattern: str) -> Column:
    year_first = regexp_replace(
        _null_unless_matches(text, pattern), pattern, "$3-$1-$2 $4:00"
    )
    return year_first.try_cast("timestamp_ntz")


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)

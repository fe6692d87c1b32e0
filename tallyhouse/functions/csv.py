"""Column expressions for parsing CSV records.

Spark's `from_csv` requires one schema for all rows and does not expose a record's field count.
These expressions preserve the count and distinguish empty fields from quoted empty strings, so
records from many tables can be validated in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from tallyhouse.functions.text import strip

# Possessive quantifiers avoid recursion in the regex engine, so fields can be any length.
_TOKEN_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED = r'"(?:[^"]++|"")*+'
_OPEN_LAST_FIELD = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'


def ends_inside_quotes(line: Column, *, begins_inside: bool) -> Column:
    """Check whether a line ends inside a quoted field, so its record continues on the next line."""
    prefixed = concat(lit('"'), line) if begins_inside else line
    return when(line.contains('"'), prefixed.rlike(_OPEN_LAST_FIELD)).otherwise(
        begins_inside
    )


def split_record(record: Column) -> Column:
    """Split a record into raw field tokens, preserving enclosing quotes."""
    regex_tokens = regexp_extract_all(concat(record, lit(",")), lit(_TOKEN_AND_COMMA))
    return when(record.contains('"'), regex_tokens).otherwise(split(record, ","))


def unquote(token: Column) -> Column:
    """Remove a token's enclosing quotes and unescape doubled quotes."""
    unescaped = replace(token.substr(lit(2), length(token) - 2), lit('""'), lit('"'))
    return when(token.startswith('"'), unescaped).otherwise(token)


def parse_record_fields(record: Column) -> Column:
    """Parse a record into an array of unquoted field values."""
    fields = transform(split_record(record), unquote)
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def stripped_text(token: Column) -> Column:
    """Unquote and trim a token. Most take a fast path that checks only the first and last byte."""
    last_byte = substring(token.cast("binary"), -1, 1)
    is_clean = token.between("#", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_clean, token).otherwise(strip(unquote(token)))


def get_stripped_field(tokens: Column, position: Column) -> Column:
    """Return the trimmed field at a 1-based position, or an empty string if it is missing."""
    return coalesce(stripped_text(get(tokens, position - 1)), lit(""))

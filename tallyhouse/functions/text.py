"""Whitespace trimming and regex patterns for type inference."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, octet_length, when

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex for the export format of each type family, narrowest type first.
TYPE_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}",
    "integer": r"-?[0-9]+",
    "decimal": r"-?[0-9]+(?:\.[0-9]+)?",
}


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matches_type_pattern(text: Column, family: str) -> Column:
    """Check whether the entire string matches `TYPE_PATTERNS[family]`."""
    return full_match(text, TYPE_PATTERNS[family])


def type_pattern_index(text: Column) -> Column:
    """Return the index of the first matching entry in `TYPE_PATTERNS`, or null if none match.

    Cheap prechecks run first, so most values need at most one regex evaluation.
    """
    size = octet_length(text)
    has_dot = text.contains(".")
    has_numeric_prefix = text.between("-", ":")
    prechecks = {
        "boolean": ~has_numeric_prefix & size.between(len("true"), len("false")),
        "date": has_numeric_prefix & (size == len("YYYY-MM-DD")),
        "timestamp": has_numeric_prefix & (size == len("YYYY-MM-DD HH:MM:SS")),
        "integer": has_numeric_prefix & ~has_dot,
        "decimal": has_numeric_prefix & has_dot,
    }
    matches = (
        prechecks[family] & matches_type_pattern(text, family)
        for family in TYPE_PATTERNS
    )
    return coalesce(*(when(is_match, index) for index, is_match in enumerate(matches)))


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name for Spark SQL so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"

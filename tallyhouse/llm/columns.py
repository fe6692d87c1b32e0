"""Text expressions and helpers for adding columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.runtime.tuning import with_column_evaluated_once

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace; Java's regex whitespace class is ASCII-only."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def strip(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def hex64(number: Column) -> Column:
    """Format a 64-bit integer as 16 lowercase hex digits."""
    return lower(lpad(F.hex(number), 16, "0"))


def row_key(identifier: Column, *content: Column) -> Column:
    """Build a 16-byte key for joining per-row results back to their source rows.

    The key is never null, distinguishes rows that share an ID by their content, and avoids skew
    from duplicate texts.
    """
    return unhex(concat(hex64(xxhash64(identifier)), hex64(xxhash64(*content))))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once regardless of downstream filters."""
    name = unique_column_name(df, "fields")
    struct_df = with_column_evaluated_once(df, name, struct_col)
    field_names = struct_df.schema[name].dataType.names
    return struct_df.withColumns(
        {field: col(name)[field] for field in field_names}
    ).drop(name)


def join_row_results(
    df: DataFrame,
    join_key: Column,
    results_df: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left-join `results_df` on `join_key` and add the fields of `build_fields(result)` as columns.

    `results_df` must have at most one row per `key`. `result` is the matching row as a struct, or
    null if there is no match.
    """
    name = unique_column_name(df, "finding")
    struct_df = results_df.select(struct("*").alias(name))
    joined_df = df.join(struct_df, join_key == col(name)["key"], "left")
    return with_struct_fields(joined_df, build_fields(col(name))).drop(name)

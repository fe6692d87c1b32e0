"""Remove boilerplate lines repeated across a site's pages, such as menus, banners and footers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    every,
    explode,
    isnull,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    rtrim,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import (
    index_range,
    let,
    row_key,
    strip,
    text_or_empty,
    join_row_results,
)
from tallyhouse.llm.steps import checkpoint_step

BOILERPLATE_RATIO = 0.1
MIN_PAGES = 3

_URL_AUTHORITY_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#\s]*)"
)


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without user info, port or trailing dot, or null if absent."""
    host = rtrim(lower(regexp_extract(url, _URL_AUTHORITY_PATTERN, 1)), lit("."))
    return nullif(host, lit(""))


def remove_boilerplate_lines(
    pages: DataFrame,
    site: Column,
    *,
    max_ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    spare_one_copy: bool = False,
    text: str = "text",
    identifier: str = "doc_id",
) -> DataFrame:
    """Add `kept_text`, with site boilerplate removed, and the counts `n_lines` and `n_dropped`.

    A line is boilerplate if the fraction of the site's pages containing it exceeds `max_ratio`. It
    must also appear on at least `min_pages` pages, so small sites do not lose all their text.
    Each site is evaluated independently.

    Text is split on line feeds, and lines are compared with surrounding whitespace stripped. A line
    is counted once per page, but every occurrence is removed. Blank lines are always kept, so a
    page without boilerplate is unchanged. Every row counts as a page, including duplicate rows and
    null or empty texts. Pages with a null site are grouped as one site.

    Enough duplicates of a page make all its lines boilerplate. With `spare_one_copy`, the lowest id
    in each group of a site's duplicates that would lose every line is re-evaluated with the group
    counted as one page. If every line is still boilerplate, that page is left unchanged. Null ids
    sort last, and rows with the same id and text get the same result.

    Only line hashes are shuffled, and they are partially aggregated first, so neither a very large
    site nor a line on all of its pages causes skew.
    """
    content = text_or_empty(text)
    site_hash = xxhash64(site, site.isNull())
    join_key = row_key(col(identifier), site_hash, content)
    line_hashes = transform(
        _split_lines(content),
        lambda line: when(strip(line) != "", xxhash64(strip(line))),
    )
    id_cols = [col(identifier).alias("id")] if spare_one_copy else []
    hashed_pages = pages.select(
        join_key.alias("key"),
        site_hash.alias("site"),
        line_hashes.alias("hashes"),
        *id_cols,
    )
    hashed_pages = checkpoint_step(hashed_pages, "line-hashes")
    boilerplate = _find_boilerplate_lines(hashed_pages, max_ratio, min_pages)

    lines = hashed_pages.select(
        "key", "site", posexplode("hashes").alias("position", "line")
    )
    dropped_lines = lines.join(boilerplate, ["site", "line"], "left_semi")
    dropped_by_page = dropped_lines.groupBy("key").agg(
        collect_set("position").alias("positions")
    )
    dropped_by_page = checkpoint_step(dropped_by_page, "dropped-lines")
    if spare_one_copy:
        retained_copies = _select_copies_to_keep(
            hashed_pages, dropped_by_page, boilerplate, max_ratio, min_pages
        )
        dropped_by_page = dropped_by_page.join(
            retained_copies, "key", "left_anti"
        ).unionByName(retained_copies)
    return join_row_results(
        pages,
        join_key,
        dropped_by_page,
        lambda result: let(
            _split_lines(content), partial(_remove_lines, result["positions"])
        ),
    )


def _find_boilerplate_lines(
    hashed_pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the boilerplate (site, line) hashes with their `pages` and `site_pages` counts."""
    site_totals = hashed_pages.groupBy("site").agg(count("*").alias("site_pages"))
    repeated_lines = (
        hashed_pages.select(
            "site", explode(array_distinct(array_compact("hashes"))).alias("line")
        )
        .groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    # Checkpoint the totals so Spark can broadcast them if small, or else split skewed partitions.
    line_counts = repeated_lines.join(checkpoint_step(site_totals, "sites"), "site")
    boilerplate = line_counts.where(
        _is_frequent(col("pages"), col("site_pages"), max_ratio, min_pages)
    )
    return checkpoint_step(boilerplate, "boilerplate")


def _select_copies_to_keep(
    hashed_pages: DataFrame,
    dropped_by_page: DataFrame,
    boilerplate: DataFrame,
    max_ratio: float,
    min_pages: int,
) -> DataFrame:
    """Select the first page in each group of duplicates that would lose every line.

    Return its `key` and the line `positions` that should still be dropped.
    """
    nonblank_hashes = array_compact("hashes")
    emptied_pages = hashed_pages.join(dropped_by_page, "key").where(
        size("positions") == size(nonblank_hashes)
    )
    first_copy = F.min(struct(isnull("id").alias("unnamed"), "id", "key", "hashes"))
    lines = (
        emptied_pages.groupBy("site", xxhash64(nonblank_hashes))
        .agg(first_copy.alias("first"), count("*").alias("copies"))
        .where("copies > 1")
        .select(
            "site",
            "copies",
            "first.key",
            posexplode("first.hashes").alias("at", "line"),
        )
    )
    deduplicated_counts = (
        col(name) - col("copies") + 1 for name in ("pages", "site_pages")
    )
    is_boilerplate = _is_frequent(*deduplicated_counts, max_ratio, min_pages)
    positions = when(
        ~every(is_boilerplate), collect_set(when(is_boilerplate, col("at")))
    )
    line_counts = lines.join(boilerplate, ["site", "line"])
    return checkpoint_step(
        line_counts.groupBy("key").agg(positions.alias("positions")), "spared-copies"
    )


def _is_frequent(
    page_count: Column, site_page_count: Column, max_ratio: float, min_pages: int
) -> Column:
    return (page_count >= min_pages) & (page_count / site_page_count > max_ratio)


def _split_lines(text: Column) -> Column:
    return when(text == "", array()).otherwise(split(text, "\n"))


def _remove_lines(positions: Column, lines: Column) -> Column:
    dropped_positions = coalesce(positions, array())
    kept_lines = transform(
        array_except(index_range(size(lines)), dropped_positions), lambda i: lines[i]
    )
    return struct(
        array_join(kept_lines, "\n").alias("kept_text"),
        size(lines).cast("bigint").alias("n_lines"),
        size(dropped_positions).cast("bigint").alias("n_dropped"),
    )

"""Extract visible text from HTML, preserving paragraph, list and table structure."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.columns import text_or_empty, with_struct_fields
from tallyhouse.llm.html_layout import render_text, extract_title
from tallyhouse.llm.html_tree import parse
from tallyhouse.runtime.tuning import register_pickle_by_value, repartition_if_small

register_pickle_by_value(__name__)


def extract_visible_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Add each page's `title` and visible `text`. Pages are processed independently, with no joins.

    - Omitted end tags, rows and cells are inferred as in a browser, and entities are decoded.
    - Scripts, styles, comments, closed dialogs and details are dropped, as is content hidden by
      the `hidden` attribute, an inline style or a simple rule in a style element (`html_styles`).
      External stylesheets are not fetched. Graphics yield no text, and formulas only their symbols.
    - Block elements start a new line, and blank lines separate paragraphs, headings, lists and
      tables. Whitespace is collapsed except in preformatted text.
    - List items are prefixed with a dash, number, letter or Roman numeral and indented by depth.
    - Table cells are aligned in columns, respecting row and column spans, for the first 400
      characters of a line. Rows taller than 20 lines, as in page layout tables, have their cells
      rendered sequentially instead.

    Menus and footers are visible, so they are kept; `line_dedup` removes them. Any string is
    accepted: malformed or truncated markup is parsed on a best-effort basis, and null or empty
    HTML yields an empty string. The title is null if the page has none.
    """
    extract_udf = arrow_udf(_extract_batch, "title string, text string")
    return with_struct_fields(
        repartition_if_small(pages), extract_udf(text_or_empty(html).cast("binary"))
    )


def extract_page_text(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    root = parse(html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n"))
    return extract_title(root), render_text(root)


def _extract_batch(pages: pa.Array) -> pa.Array:
    results = [
        extract_page_text(page.as_py().decode(errors="replace")) for page in pages
    ]
    return pa.array(results, pa.struct({"title": pa.string(), "text": pa.string()}))

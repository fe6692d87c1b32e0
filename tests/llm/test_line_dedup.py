from __future__ import annotations

from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import jobs
from tallyhouse.llm.columns import WHITE_SPACE
from tallyhouse.llm.line_dedup import extract_host, remove_boilerplate_lines
from tallyhouse.sources.local import create_local_df
from tests.llm.corpora import (
    bag,
    documents,
    make_edge_case_texts,
    with_conflicting_columns,
)


def brute_force_line_dedup(
    pages: list[tuple[str | None, str | None]], max_ratio: float, min_pages: int
) -> list[str]:
    page_lines = [(site, (text or "").split("\n")) for site, text in pages]
    pages_per_site = Counter(site for site, _ in page_lines)
    doc_freq = Counter()
    for site, lines in page_lines:
        doc_freq.update({(site, line.strip(WHITE_SPACE)) for line in lines})

    def should_keep(site: str | None, line: str) -> bool:
        key = line.strip(WHITE_SPACE)
        return (
            not key
            or doc_freq[site, key] < min_pages
            or doc_freq[site, key] / pages_per_site[site] <= max_ratio
        )

    return [
        "\n".join(line for line in lines if should_keep(site, line))
        for site, lines in page_lines
    ]


def test_line_frequency_is_computed_per_site(spark):
    pages = [
        (1, "small", "menu\none\n\n menu\r"),
        (2, "small", "menu\ntwo\ntwo\ntwo"),
        (3, "small", "three"),
        (4, "large", "menu\nfour"),
        (5, "large", "menu\nfive"),
        (6, "large", None),
        (7, "large", ""),
        (8, "single", "menu"),
        (9, None, "footer"),
        (10, None, "footer"),
    ]
    df = create_local_df(spark, pages, "doc_id int, site string, text string")
    cleaned_df = remove_boilerplate_lines(df, col("site"), max_ratio=0.5, min_pages=2)
    assert [
        (row.kept_text, row.n_lines, row.n_dropped)
        for row in sorted(cleaned_df.collect())
    ] == [
        ("one\n", 4, 2),
        ("two\ntwo\ntwo", 4, 1),
        ("three", 1, 0),
        ("menu\nfour", 2, 0),
        ("menu\nfive", 2, 0),
        ("", 0, 0),
        ("", 0, 0),
        ("menu", 1, 0),
        ("", 1, 1),
        ("", 1, 1),
    ]


def test_extract_host(spark):
    expected_hosts = {
        "HTTPS://someone@WWW.Example.org.:8080/a@b?c#d": "www.example.org",
        "//example.org?q=1": "example.org",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        "no url at all": None,
        None: None,
    }
    df = create_local_df(spark, [(url,) for url in expected_hosts], "url string")
    assert dict(df.select("url", extract_host(col("url"))).collect()) == expected_hosts


def test_edge_case_rows_and_empty_table(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_texts()))
    rows = remove_boilerplate_lines(df, col("source"), min_pages=2).collect()
    assert bag((row.doc_id, row.text) for row in rows) == bag(make_edge_case_texts())
    expected = brute_force_line_dedup([(row.source, row.text) for row in rows], 0.1, 2)
    assert [row.kept_text for row in rows] == expected
    assert any(row.n_dropped for row in rows) and {row.line for row in rows} == {"mine"}
    assert remove_boilerplate_lines(df.limit(0), col("source")).collect() == []


@pytest.mark.parametrize(("options", "ratio"), [({}, 0.02), ({"max_ratio": 0.1}, 0.1)])
def test_job_on_sample_pages(spark, data_root, options, ratio):
    data_dir = str(data_root / "sf0.1")
    pages = jobs.page_texts(spark, data_dir).collect()
    expected = brute_force_line_dedup(
        [(urlsplit(page.url).hostname, page.text) for page in pages], ratio, 3
    )
    rows = jobs.page_texts_without_boilerplate(spark, data_dir, **options).collect()
    page_ids = [page.page_id for page in pages]
    assert bag((row.page_id, row.text) for row in rows) == bag(zip(page_ids, expected))
    assert any(row.n_dropped for row in rows)

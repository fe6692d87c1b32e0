"""Test CSV field parsing and reading records from export folders."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from tallyhouse.errors import ExportError
from tallyhouse.functions.csv import parse_record_fields, split_record, stripped_text
from tallyhouse.functions.text import WHITE_SPACE
from tallyhouse.plans.discovery import raw_csv_scan
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.local import create_local_df
from tests.comparison import collect_sorted_rows
from tests.datasets import write_csv_folder

ALPHABET = 'a1~#,"\n\r \t\\é\xa0\U0001f6a4'


def as_record(fields: list[str]) -> str:
    def quote_if_needed(field: str) -> str:
        return (
            '"' + field.replace('"', '""') + '"'
            if set(field) & set(',"\r\n')
            else field
        )

    return ",".join(map(quote_if_needed, fields))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text(ALPHABET), min_size=1, max_size=5), min_size=20, max_size=40
    )
)
def test_arbitrary_fields_round_trip(spark, records):
    df = create_local_df(spark, zip(map(as_record, records)), "text string")
    text_col = col("text")
    parsed_df = df.select(
        parse_record_fields(text_col), transform(split_record(text_col), stripped_text)
    )
    expected = [
        (fields, [field.strip(WHITE_SPACE) for field in fields]) for fields in records
    ]
    assert [tuple(row) for row in parsed_df.collect()] == expected


def test_parses_field_with_one_million_quotes(spark):
    fields = ["1", 'a"' * 1_000_000, ""]
    df = create_local_df(spark, [(as_record(fields),)], "text string")
    assert df.select(parse_record_fields(col("text"))).first()[0] == fields


@pytest.mark.parametrize(
    ("line_end", "split"), [("\n", "300"), ("\r\n", "300"), ("\n", "5000")]
)
def test_preserves_records_across_partition_boundaries(
    spark, tmp_path, line_end, split
):
    rng = random.Random(5)

    def generate_field() -> str:
        return "".join(rng.choices(ALPHABET, k=rng.choice([0, 3, 9, 400])))

    records = [
        as_record([generate_field() for _ in range(rng.randint(1, 3))])
        for _ in range(60)
    ]
    records[::4] = [f'3" hose,{record},5"' for record in records[::4]]
    records[::7] = [f'2" pipe,{record}' for record in records[::7]]
    folder = write_csv_folder(tmp_path, {"notes.csv": ['"a\nb",c', *records]}, line_end)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    export = Exports.open(session, folder)
    session.conf.set("spark.sql.files.maxPartitionBytes", "777")

    assert export.files.first().header_text == '"a\nb",c'
    assert [text for _, _, text in collect_sorted_rows(export.records)] == records


def test_scan_reads_only_top_level_csv_files(spark, tmp_path):
    files = {
        "a [1]+ç%20.CSV": ["\N{ZERO WIDTH NO-BREAK SPACE}x,y", "1", "", "1,2,3"],
        "header only.csv": ["x"],
        "nothing.csv": [],
        "readme.txt": ["x", "1"],
        "year=2020/old.csv": ["x", "1"],
    }
    folder = write_csv_folder(tmp_path / "monday", files)
    scanned_rows = [row[1:] for row in collect_sorted_rows(raw_csv_scan(spark, folder))]
    assert scanned_rows == [
        ("monday", "a [1]+ç%20.CSV", 1, ["1", ""]),
        ("monday", "a [1]+ç%20.CSV", 1, ["", ""]),
        ("monday", "a [1]+ç%20.CSV", 3, ["1", "2"]),
    ]
    assert [
        row[-1] for row in collect_sorted_rows(Exports.open(spark, folder).files)
    ] == ["x,y", "x", ""]


def test_folder_without_csv_files_raises(spark, tmp_path):
    folder = write_csv_folder(tmp_path, {"readme.txt": ["x"], "old/orders.csv": ["id"]})
    with pytest.raises(ExportError, match="no CSV files"):
        raw_csv_scan(spark, folder)


def test_scan_reads_hidden_files_that_spark_skips(spark, tmp_path):
    file_names = [".b.csv", "_b.csv", "b.csv"]
    folder = write_csv_folder(tmp_path, {name: ["id", name] for name in file_names})
    scanned_df = raw_csv_scan(spark, folder).select("file_name", "fields")
    assert collect_sorted_rows(scanned_df) == [(name, [name]) for name in file_names]


def test_quote_in_unquoted_field_is_literal(spark, tmp_path):
    names = ['Hose 3" blue', *["Rope"] * 998, 'Pipe 5" red']
    lines = ["id,name", *(f"{part_id},{name}" for part_id, name in enumerate(names))]
    scanned_df = raw_csv_scan(spark, write_csv_folder(tmp_path, {"parts.csv": lines}))
    assert [row[-1][1] for row in collect_sorted_rows(scanned_df)] == names


def test_unterminated_quoted_field_raises(spark, tmp_path):
    folder = write_csv_folder(tmp_path, {"notes.csv": ["id,text", '1,"cut off']})
    with pytest.raises(ExportError, match="notes.csv .* line 2"):
        raw_csv_scan(spark, folder)


def test_non_utf8_file_raises(spark, tmp_path):
    (tmp_path / "parts.csv").write_text("name\nPeças\n", encoding="latin-1")
    with pytest.raises(ExportError, match="parts.csv is not UTF-8"):
        raw_csv_scan(spark, str(tmp_path))


def test_record_id_ends_with_starting_line_number(spark, tmp_path):
    folder = write_csv_folder(tmp_path, {"notes.csv": ["text", '"a\n\nb","c\nd"', "e"]})
    assert [
        row[0] % 1000
        for row in collect_sorted_rows(Exports.open(spark, folder).records)
    ] == [2, 6]

"""Test type and key inference from column values and names."""

from __future__ import annotations

import json

import pytest

from tallyhouse.operators.inference import TypeRules, infer_columns
from tallyhouse.operators.key_discovery import resolve_foreign_keys
from tallyhouse.plans.discovery import infer_export_schema
from tallyhouse.plans.loads import load
from tallyhouse.sources.erp_schema import ERP_SCHEMA
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.schema import Field, Schema, Table
from tallyhouse.sources.warehouse import Warehouse
from tests.comparison import collect_sorted_rows
from tests.datasets import (
    build_export_tables,
    make_valid_export,
    write_csv_folder,
    write_data,
)

TYPE_CASES = [
    ("flag", ["TRUE", "false"], "BOOLEAN", False),
    ("bit", ["0", "1"], "INTEGER", False),
    ("day", ["2024-02-29", " "], "DATE", True),
    ("bad_day", ["2025-13-45"], "DATE", False),
    ("seen", ["2024-01-01 10:00:00", "2024-01-01T11:00:00"], "TIMESTAMP", False),
    ("mixed", ["2024-01-01", "2024-01-01 10:00:00"], "VARCHAR(20)", False),
    ("n", ["-2147483648", "2147483647", "007"], "INTEGER", False),
    ("n", ["2147483648", "-9223372036854775808"], "BIGINT", False),
    ("n", ["9223372036854775808"], "NUMERIC(19,0)", False),
    ("qty", ["107", "107.000"], "NUMERIC(8,3)", False),
    ("x", ["-1234.5", "0.25"], "NUMERIC(8,2)", False),
    *(("x", [text], "VARCHAR(10)", False) for text in ("+1", "1e3", ".5", "5.")),
    ("phone", ["01234567890"], "VARCHAR(20)", False),
    ("reception_date", ["2024-01-01"], "VARCHAR(10)", False),
    ("reorder_point", [""], "NUMERIC(12,2)", True),
    ("sku_cost", [], "NUMERIC(12,2)", True),
    ("notes", [""], "TEXT", True),
    ("body", ["é" * 500], "VARCHAR(500)", False),
    ("body", ["é" * 501], "TEXT", False),
    ("id", ["1", ""], "INTEGER", False),
]


def open_export(spark, folder, files) -> Exports:
    return Exports.open(spark, write_data(folder, **build_export_tables(today=files)))


def test_infers_expected_type_and_nullability(spark, tmp_path):
    files = {
        f"{n:02d}.csv": [name, *values]
        for n, (name, values, _, _) in enumerate(TYPE_CASES)
    }
    inferred_rows = collect_sorted_rows(
        infer_columns(open_export(spark, tmp_path, files))
    )
    assert [row[4:6] for row in inferred_rows] == [case[2:] for case in TYPE_CASES]


def test_inference_rules_are_configurable(spark, tmp_path):
    export = open_export(spark, tmp_path, {"a.csv": ["phone,isbn,x", "1,1,1.5"]})
    rules = TypeRules(code_hints=["isbn"], text_lengths=[13], spare_digits=0)
    types = [row[4] for row in collect_sorted_rows(infer_columns(export, rules))]
    assert types == ["INTEGER", "VARCHAR(13)", "NUMERIC(2,1)"]


def test_resolves_all_declared_foreign_keys_from_names(spark, tmp_path):
    foreign_key_rows = resolve_foreign_keys(
        open_export(spark, tmp_path, make_valid_export(0))
    ).collect()
    inferred_keys = {
        (row.file_name[:-4], row.column_name, row.ref_table) for row in foreign_key_rows
    }
    declared_keys = {
        (key.table_name, key.column_name, key.ref_table)
        for key in ERP_SCHEMA.foreign_keys
    }
    assert len(declared_keys) == 37
    assert inferred_keys == declared_keys | {
        ("customers", "tax_id", None),
        ("suppliers", "tax_id", None),
        ("stock_movements", "reference_id", None),
    }


def test_export_loads_with_its_inferred_schema(spark, tmp_path):
    files = {
        "boats.CSV": [
            "id,name,Name,,serial,it`s",
            f"1, Ann,b,,{'7' * 44},1.5",
            "2,c,d,,8,2",
        ],
        "trips.csv": ["boat_id,buyer_id,day", "1,5,2024-02-29", "02,5,"],
        "log.csv": ["stamp", "9" * 38, "9" * 38],
    }
    folder = write_csv_folder(tmp_path / "monday", files)
    infer_export_schema(spark, folder, target=str(tmp_path / "schemas"))
    schema_json = (tmp_path / "schemas" / "monday.schema.json").read_text()
    schema = Schema.from_json(schema_json)

    load(spark, folder, target=str(tmp_path / "tables"), schema=schema)

    warehouse = Warehouse.open(spark, str(tmp_path / "tables"))
    assert json.loads(schema_json)["unresolved_columns"] == ["trips.buyer_id"]
    assert [key.ref_table for key in schema.foreign_keys] == ["boats"]
    assert schema["trips"].key == ("boat_id", "buyer_id")
    assert collect_sorted_rows(warehouse.read("boats"))[0] == (
        1,
        " Ann",
        "b",
        None,
        "7" * 44,
        1.5,
    )
    assert warehouse.read("log").count() == 2


def test_declared_schema_round_trips_through_json():
    assert Schema.from_json(ERP_SCHEMA.to_json()) == ERP_SCHEMA


def test_rejects_invalid_schema_definitions():
    with pytest.raises(ValueError, match="unknown type"):
        Field("x", "FLOAT")
    with pytest.raises(ValueError, match="key columns"):
        Table("t", (Field("x", "TEXT"),), key=("id",))
    with pytest.raises(ValueError, match="customers"):
        Schema.from_json(ERP_SCHEMA.only("addresses").to_json())

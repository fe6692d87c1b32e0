"""Test that loads are atomic across tables. The invalid records are synthetic test data."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tallyhouse.errors import ExportError, LoadRejectedError, WarehouseError
from tallyhouse.plans import loads, sales, validation
from tallyhouse.runtime.files import Files
from tallyhouse.runtime.scratch import new_scratch_path, scratch_scope
from tallyhouse.sources.schema import Field, Schema, Table
from tallyhouse.sources.warehouse import Warehouse, TableWrite
from tests.comparison import collect_sorted_rows
from tests.datasets import (
    build_export_tables,
    make_valid_export,
    write_csv_folder,
    write_data,
)

DOCKS = Table(
    "docks",
    (
        Field("id", "INTEGER"),
        Field("name", "VARCHAR(4)", nullable=True),
        Field("parent_id", "INTEGER", nullable=True, references="docks"),
    ),
    key=("id",),
)
BERTHS = Table(
    "berths",
    (
        Field("dock_id", "BIGINT", references="docks"),
        Field("row", "TEXT"),
        Field("place", "TEXT"),
        Field("fee", "NUMERIC(3,1)"),
    ),
    key=("dock_id", "row", "place"),
)
SCHEMA = Schema((BERTHS, DOCKS))

VALID_EXPORT = {
    "docks.csv": ["any,header", "1,,", '2,"",1', '003," é\n",3'],
    "berths.csv": ["header", "1,a|b,c,99.94", "1,a,b|c, -0.05 "],
}


def with_record(file_name: str, record: str) -> dict[str, list[str]]:
    return VALID_EXPORT | {file_name: [*VALID_EXPORT[file_name], record]}


INVALID_EXPORTS = {
    "docks: 1 repeated key": with_record("docks.csv", " 3,x,"),
    "berths.dock_id: 1 not in docks": with_record("berths.csv", "4,a,a,1"),
    "docks.parent_id: 1 not in docks": with_record("docks.csv", "4,x,5"),
    "berths.fee: 1 missing": with_record("berths.csv", "2,a,a,"),
    "berths.fee: 1 malformed": with_record("berths.csv", '2,a,a,""'),
    "berths.fee: 1 oversize": with_record("berths.csv", "2,a,a,99.95"),
    "docks.name: 1 oversize": with_record("docks.csv", "4,abcde,"),
    "docks: 1 record": with_record("docks.csv", ""),
    "berths.csv is missing": {"docks.csv": VALID_EXPORT["docks.csv"]},
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    exports = build_export_tables(
        good=VALID_EXPORT, grown=with_record("docks.csv", "4,new,"), **INVALID_EXPORTS
    )
    return write_data(tmp_path_factory.mktemp("exports"), **exports)


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("loaded"))
    loads.load(spark, data_dir, target=target, schema=SCHEMA, export="good")
    return Warehouse.open(spark, target)


def test_load_casts_values_without_cleaning(loaded):
    assert collect_sorted_rows(loaded.read("docks")) == [
        (1, None, None),
        (2, "", 1),
        (3, " é\n", 3),
    ]
    assert [row[-1] for row in collect_sorted_rows(loaded.read("berths"))] == [
        Decimal("-0.1"),
        Decimal("99.9"),
    ]


@pytest.mark.parametrize("violation", INVALID_EXPORTS)
def test_rejected_load_reports_violation_and_leaves_warehouse_unchanged(
    spark, data_dir, loaded, violation
):
    with pytest.raises(LoadRejectedError) as exc_info:
        loads.load(spark, data_dir, target=loaded.root, schema=SCHEMA, export=violation)
    (message,) = exc_info.value.violations
    assert message.startswith(violation)
    assert Warehouse.open(spark, loaded.root) == loaded


def test_load_without_reset_raises_if_table_exists(spark, data_dir, loaded):
    with pytest.raises(WarehouseError, match="berths, docks"):
        loads.load(
            spark,
            data_dir,
            target=loaded.root,
            schema=SCHEMA,
            export="good",
            reset=False,
        )


def test_dry_run_counts_records_without_writing(spark, data_dir, tmp_path):
    options = {"target": str(tmp_path), "schema": SCHEMA, "dry_run": True}
    load_plan_df = loads.load(spark, data_dir, export="good", **options)
    assert collect_sorted_rows(load_plan_df) == [
        ("good", "berths", True, 2, 5),
        ("good", "docks", True, 3, 5),
    ]
    with pytest.raises(LoadRejectedError, match="berths.csv is missing"):
        loads.load(spark, data_dir, export="berths.csv is missing", **options)
    assert not list(tmp_path.iterdir())


def test_csv_folder_is_staged_for_load_but_not_for_dry_run(spark, tmp_path):
    folder = write_csv_folder(tmp_path / "export", VALID_EXPORT)
    with scratch_scope(spark):
        scratch_dir = new_scratch_path(spark, "any").rpartition("/")[0]
        load_plan_df = loads.load(spark, folder, schema=SCHEMA, dry_run=True)
        assert collect_sorted_rows(
            load_plan_df.select("table_name", "record_count")
        ) == [("berths", 2), ("docks", 3)]
        assert (
            Files(spark).folder_names(scratch_dir)
            == Files(spark).file_names(scratch_dir)
            == []
        )
        loads.load(spark, folder, schema=SCHEMA, target=str(tmp_path / "tables"))
        assert len(Files(spark).folder_names(scratch_dir)) == 1


def test_orphan_detection_cascades_and_preserves_valid_cycles(spark, tmp_path):
    orphan_chain = [f"{dock_id},x,{dock_id - 1}" for dock_id in range(1, 31)]
    files = {
        "docks.csv": ["header", *orphan_chain, "40,x,41", "41,x,40", "42,x,42"],
        "berths.csv": ["header", "2,a,a,1", "40,a,a,1"],
    }
    data_dir = write_data(tmp_path, **build_export_tables(damaged=files))
    orphans_df = validation.cascading_orphans(
        spark, data_dir, export="damaged", schema=SCHEMA
    )
    assert collect_sorted_rows(orphans_df) == [
        *((n, "docks", n) for n in range(1, 31)),
        (34, "berths", 3),
    ]


def test_interrupted_load_commits_nothing_and_succeeds_on_retry(
    spark, data_dir, tmp_path, monkeypatch
):
    target = str(tmp_path)
    initial_writes = [
        TableWrite("docks", spark.range(1)),
        TableWrite("own", spark.range(7)),
    ]
    Warehouse.open(spark, target).commit(*initial_writes)

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Files, "write_text", raise_interrupt)
        loads.load(spark, data_dir, target=target, schema=SCHEMA, export="grown")
    assert "berths" not in Warehouse.open(spark, target)
    assert Warehouse.open(spark, target).read("docks").count() == 1

    loads.load(spark, data_dir, target=target, schema=SCHEMA, export="grown")
    warehouse = Warehouse.open(spark, target)
    assert [warehouse.read(name).count() for name in ("berths", "docks", "own")] == [
        2,
        4,
        7,
    ]


def test_quarantine_load_preserves_raw_text_and_is_idempotent(spark, tmp_path):
    files = {"docks.csv": ["header", "1,old,", "01,new,9", "1,too long,", '2,"a\nb"']}
    data_dir = write_data(tmp_path / "data", **build_export_tables(followup=files))
    for _ in range(2):
        loads.load_with_quarantine(
            spark, data_dir, target=str(tmp_path / "tables"), schema=SCHEMA
        )
    warehouse = Warehouse.open(spark, str(tmp_path / "tables"))
    assert collect_sorted_rows(warehouse.read("docks")) == [(1, "new", 9)]
    assert collect_sorted_rows(warehouse.read("berths")) == []
    assert collect_sorted_rows(warehouse.read("quarantine")) == [
        (1, "docks", "1,old,", "superseded"),
        (3, "docks", "1,too long,", "bad_value"),
        (4, "docks", '2,"a\nb"', "wrong_width"),
    ]


def test_reports_match_between_csv_source_and_warehouse(spark, tmp_path):
    folder = write_csv_folder(tmp_path / "monday", make_valid_export())
    loads.load(spark, folder, target=str(tmp_path / "tables"))
    warehouse_rows = collect_sorted_rows(
        sales.category_revenue(spark, str(tmp_path / "tables"))
    )
    assert collect_sorted_rows(sales.category_revenue(spark, folder)) == warehouse_rows
    monthly_sales = validation.export_to_sales_report(spark, folder).collect()
    assert sum(row.units for row in monthly_sales) == 1 + 2 + 3 + 5 + 6


def test_csv_report_raises_on_malformed_record_or_missing_table(spark, tmp_path):
    folder = write_csv_folder(
        tmp_path, {"orders.csv": [*make_valid_export()["orders.csv"], "7,short"]}
    )
    with pytest.raises(ExportError, match="7,short"):
        sales.monthly_channel_revenue(spark, folder)
    assert validation.typed_orders_scan(spark, folder).count() == 6
    with pytest.raises(ExportError, match="lacks"):
        sales.category_revenue(spark, folder)


def test_snapshot_diff_of_subfolders_writes_changes_with_new_records(spark, tmp_path):
    files = {
        "may/docks.csv": ["id,name,gone", "1,a,x", "2,b,x", "3,c,x"],
        "june/docks.csv": ["name,id", " a ,1", "old,2", "B,2", "d,4", "no key,"],
    }
    folder = write_csv_folder(tmp_path / "exports", files)
    target = str(tmp_path / "tables")
    loads.export_snapshot_diff(
        spark, folder, target=target, schema=SCHEMA, old="may", new="june"
    )
    assert collect_sorted_rows(
        Warehouse.open(spark, target).read("export_changes")
    ) == [
        ("docks", "2", "update", "name", "B,2"),
        ("docks", "3", "delete", None, None),
        ("docks", "4", "insert", None, "d,4"),
    ]

"""Test CLI job dispatch and argument parsing."""

from __future__ import annotations

import pytest

from tallyhouse.cli import discover_jobs, main
from tallyhouse.sources.erp_schema import ERP_SCHEMA
from tests.datasets import write_csv_folder


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in discover_jobs())


def test_options_are_parsed_into_typed_parameters(spark, sample_dir, tmp_path, caplog):
    output_dir = str(tmp_path / "forecast")
    options = ["--test", "2025-06:2025-07", "--window", "2", "--output", output_dir]
    assert main(["product_demand_forecast", sample_dir, *options], spark) == 0
    assert spark.read.parquet(output_dir).where("forecast is not null").count() == 2
    assert "names the products [" in caplog.text


def test_schema_is_loaded_from_json_file(spark, sample_dir, tmp_path, capsys):
    schema_path = tmp_path / "schema.json"
    schema_path.write_text(ERP_SCHEMA.only("brands").to_json())
    assert (
        main(["load", sample_dir, "--dry-run", "--schema", str(schema_path)], spark)
        == 0
    )
    stdout = capsys.readouterr().out
    assert "brands" in stdout and "orders" not in stdout


def test_failure_prints_error_and_returns_nonzero_exit_code(spark, sample_dir, capsys):
    assert (
        main(["similar_products", sample_dir, "--product", "Unobtainium"], spark) == 1
    )
    assert "no product is named 'Unobtainium'" in capsys.readouterr().err


def test_inference_options_are_passed_to_discovery_jobs(spark, tmp_path):
    files = {"boats.csv": ["id,skipper_id,hull", "1,1,007"], "people.csv": ["id", "1"]}
    export_dir = write_csv_folder(tmp_path / "export", files)
    output_dir = str(tmp_path / "dictionary")
    options = [
        "--aliases",
        '{"skipper": "people"}',
        "--rules",
        '{"code_hints": ["hull"]}',
    ]
    assert (
        main(
            ["export_data_dictionary", export_dir, "--output", output_dir, *options],
            spark,
        )
        == 0
    )
    columns = {row.column_name: row for row in spark.read.parquet(output_dir).collect()}
    assert (columns["skipper_id"].ref_table, columns["hull"].sql_type) == (
        "people",
        "VARCHAR(10)",
    )

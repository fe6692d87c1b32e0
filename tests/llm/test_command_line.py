from __future__ import annotations

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.__main__ import main


def test_help_lists_jobs_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert (
        "packed_pieces" in help_text
        and "quality_scores" in help_text
        and "read_table" not in help_text
    )


def test_archive_splits_by_file_size_and_rejects_overwrite(
    spark, sample_dir, tmp_path, capsys
):
    archive_dir = tmp_path / "archive"
    output_path = str(tmp_path / "listing")
    argv = [
        "archived_pages",
        sample_dir,
        "--target",
        str(archive_dir),
        "--file-bytes",
        "100000",
    ]
    assert main([*argv, "--output", output_path], spark) == 0
    records = spark.read.parquet(output_path).collect()
    assert len(records) == jobs.read_table(spark, sample_dir, "pages").count()
    assert (
        len({record.file for record in records})
        == len(list(archive_dir.glob("*.warc.gz")))
        > 1
    )

    assert main(argv, spark) == 1
    assert "already holds an archive" in capsys.readouterr().err

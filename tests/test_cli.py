"""The command-line entry runs a named job and prints its result."""

from __future__ import annotations

import shutil

import pytest

from stratiform.__main__ import JOBS, main


def _folder(sf, tmp_path):
    """A landing folder with the salaries as one file."""
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{sf}/salaries.parquet", tmp_path / "landing" / "s.parquet")
    return str(tmp_path / "landing")


def test_cli_runs_a_job(spark, sf, capsys):
    main(["duplicate_tailnums", sf, "--show", "5"])
    out = capsys.readouterr().out
    assert "tailnum" in out and "copies" in out


def test_cli_fails_when_an_audit_finds_violations(sf):
    with pytest.raises(SystemExit) as stopped:
        main(["data_quality_audit", sf])
    assert stopped.value.code == 1


def test_cli_streams_a_landing_folder(spark, sf, tmp_path, capsys):
    main(["stream_bronze_append", _folder(sf, tmp_path), "--root", str(tmp_path / "root")])
    assert "emp_no" in capsys.readouterr().out


def test_cli_knows_the_jobs():
    assert {"medallion_run", "data_quality_audit", "lowest_per_group", "upsert_batches"} <= set(JOBS)

"""Tests for the CLI, its settings files, and the workflow built on the public API."""

import json
from pathlib import Path

import pytest

import skytypes
from skytypes import settings as job_settings
from skytypes.cli import main
from skytypes.jobs import JOBS
from tests.brute_force import close, values


def test_every_job_is_listed_and_described(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    job_docs = (Path(__file__).parents[1] / "JOBS.md").read_text()
    for name in JOBS:
        assert f"  {name} " in listing and f"**`{name}`**" in job_docs
        main(["describe", name])
        assert capsys.readouterr().out.strip()


def test_status_lists_streaming_table_paths(spark, awkward_dir, tmp_path, capsys):
    overrides = [f"output={tmp_path}", f"feed.path={awkward_dir}/readings.parquet"]
    overrides += ["feed.files_per_batch=2"]
    main(
        [
            "run",
            "stream_kept_counts",
            f"--tables={awkward_dir}",
            *(f"--set={override}" for override in overrides),
        ]
    )
    assert "kept_count" in capsys.readouterr().out
    main(["status", str(tmp_path)])
    status = json.loads(capsys.readouterr().out)
    assert status["steps"] == 2
    (total_rows,) = (
        spark.read.parquet(*status["tables"]["totals"])
        .groupBy()
        .sum("row_count")
        .first()
    )
    assert total_rows == spark.read.parquet(f"{awkward_dir}/readings.parquet").count()


def test_reads_password_from_environment(monkeypatch):
    # The JDBC URL and password are dummy values.
    monkeypatch.setenv(job_settings.PASSWORD_ENV_VAR, "made-up-password")
    source = job_settings.resolve_source(
        {"database": {"url": "jdbc:made:up", "driver": "made.Up"}}
    )
    assert source.password == "made-up-password" and "made-up" not in repr(source)

"""Tests for the command-line interface."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starloom.cli import main
from starloom.jobs import JOBS
from tests.comparison import collect_sorted
from tests.tables import SAMPLE_TABLES, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in JOBS)


def test_options_are_passed_to_job(spark, tmp_path):
    source = write_tables(tmp_path / "source", SAMPLE_TABLES)
    output = str(tmp_path / "result")
    main(
        [
            "monthly_revenue",
            source,
            "--calendar",
            "2005-05-25..2005-05-31",
            "--output",
            output,
        ]
    )
    assert collect_sorted(spark.read.parquet(output)) == [
        (2005, 5, "May", 1, Decimal("1.00"))
    ]


def test_refresh_database_reads_target_options_from_file(
    tmp_path, capsys, database_url
):
    # The database user is a dummy test account.
    (tmp_path / "options.json").write_text('{"user": "loader"}')
    source = write_tables(tmp_path / "source", SAMPLE_TABLES)
    main(
        [
            "refresh_database",
            source,
            database_url("target"),
            "--target-options",
            str(tmp_path / "options.json"),
        ]
    )
    assert "1008.97" in capsys.readouterr().out

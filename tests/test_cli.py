"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from tests.builders import make_processed_rows, write_extract, write_tables
from tieout.cli import main
from tieout.jobs import JOBS
from tieout.sources.stored import StoredTable
from tieout.streaming.runner import get_result_table


@pytest.fixture
def inputs(tmp_path):
    write_tables(tmp_path, processed_rows=make_processed_rows("1,A,1,10"))
    write_extract(tmp_path / "in", "240527", "1,A,settled,2,20")
    write_extract(tmp_path / "in", "240528")
    return [
        "--folder",
        str(tmp_path / "in"),
        "--table",
        f"parquet.`{tmp_path}/processed_rows.parquet`",
    ]


def test_day_command_exit_code_reflects_status(spark, inputs, capsys):
    assert main(["day", "240527", "--json", *inputs], spark) == 3
    assert json.loads(capsys.readouterr().out)["revenue_variance"] == 10
    assert main(["day", "240528", *inputs], spark) == 0
    assert "**match**" in capsys.readouterr().out
    assert main(["day", "yesterday", *inputs], spark) == 4
    assert "six digits" in capsys.readouterr().out


def test_ask_command_prints_answer(spark, inputs, capsys):
    assert main(["ask", "How did May 27th go?", "--year", "2024", *inputs], spark) == 0
    assert "| 1 | A | 2.00 | 1.00 | 20.00 | 10.00 |" in capsys.readouterr().out


def test_watch_command_stores_one_result_per_file(spark, inputs, tmp_path):
    assert main(["watch", "--store", str(tmp_path / "store"), *inputs], spark) == 0
    assert get_result_table(spark, str(tmp_path / "store")).read().count() == 2


def test_run_command_writes_tables_and_output_to_given_paths(spark, inputs, tmp_path):
    path_args = [
        "--data",
        str(tmp_path),
        "--store",
        str(tmp_path / "store"),
        "--out",
        str(tmp_path / "out"),
    ]
    assert main(["run", "reconcile_history", *path_args], spark) == 0
    assert (
        spark.read.parquet(path_args[5]).count()
        == StoredTable(spark, path_args[3]).read().count()
        == 1
    )
    with pytest.raises(SystemExit):
        main(["run", "strict_breaks", *path_args], spark)


def test_jobs_command_and_readme_list_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []

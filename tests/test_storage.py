"""Tests for stored tables and scratch storage."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.builders import (
    MAY_27,
    make_processed_rows,
    create_catalog_table,
    write_extract,
)
from tests.compare import list_checkpoint_dirs, to_sorted_tuples
from tests.faults import SimulatedCrash, stop_at_commit
from tieout import day_payload
from tieout.sources.filesystem import FileSystem
from tieout.sources.scratch import materialize, materialized, get_scratch_root
from tieout.sources.stored import StoredTable
from tieout.sources.tables import create_local_df

MAY_28 = date(2024, 5, 28)


def days(spark, *rows):
    return create_local_df(spark, rows, "day date, value int")


def test_replace_overwrites_or_clears_only_specified_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "a table [1]"), partition_by="day")
    table.replace(days(spark, (None, 0), (MAY_27, 1), (MAY_28, 2)), bookmark={"at": 1})
    snapshot_df = table.read()
    table.replace(days(spark, (MAY_27, 3)), [MAY_27, None])
    assert to_sorted_tuples(table.read()) == [(MAY_27, 3), (MAY_28, 2)]
    assert to_sorted_tuples(table.read([MAY_28, None])) == [(MAY_28, 2)]
    assert to_sorted_tuples(snapshot_df) == [(None, 0), (MAY_27, 1), (MAY_28, 2)]
    assert (table.bookmark(), table.unused_folders()) == ({"at": 1}, [])
    table.replace(days(spark))
    assert (table.read().dtypes, to_sorted_tuples(table.read())) == (
        [("day", "date"), ("value", "int")],
        [],
    )


def test_failed_write_leaves_rows_and_bookmark_unchanged(spark, tmp_path, monkeypatch):
    def fail_validation(_):
        raise SimulatedCrash

    table = StoredTable(spark, str(tmp_path / "t"), partition_by="day")
    update_df = days(spark, (MAY_28, 2))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(days(spark, (MAY_27, 1)), bookmark={"at": 1})
    with stop_at_commit(monkeypatch, "/t"), pytest.raises(SimulatedCrash):
        table.replace(update_df, bookmark={"at": 2})
    with pytest.raises(SimulatedCrash):
        table.replace(update_df, bookmark={"at": 2}, check=fail_validation)
    with pytest.raises(ValueError, match="outside the replaced partitions"):
        table.replace(update_df, [MAY_27])
    assert (
        to_sorted_tuples(table.read()),
        table.bookmark(),
        len(table.unused_folders()),
    ) == ([(MAY_27, 1)], {"at": 1}, 3)


def test_upsert_replaces_rows_by_key(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.upsert(days(spark, (MAY_27, 1), (MAY_28, 2)), ["day"])
    table.upsert(days(spark, (MAY_28, 3)), ["day"])
    assert to_sorted_tuples(table.read()) == [(MAY_27, 1), (MAY_28, 3)]


def test_writer_deletes_only_its_own_directories_after_retention_expires(
    spark, tmp_path, monkeypatch
):
    StoredTable(spark, str(tmp_path)).replace(days(spark, (MAY_27, 0)))
    table = StoredTable(spark, str(tmp_path))
    table.replace(days(spark, (MAY_27, 1)))
    (previous_run_dir,) = table.unused_folders()
    table.replace(days(spark, (MAY_27, 2)))
    assert len(table.unused_folders()) == 2
    monkeypatch.setattr("tieout.sources.stored.RETENTION_SECONDS", 0)
    for value in range(3, 6):
        previous_df = table.read()
        table.replace(days(spark, (MAY_27, value)))
    assert (
        len(table.unused_folders()) == 2 and previous_run_dir in table.unused_folders()
    )
    assert (to_sorted_tuples(previous_df), to_sorted_tuples(table.read())) == (
        [(MAY_27, 4)],
        [(MAY_27, 5)],
    )


def test_day_payload_supports_pagination_and_cleans_up_scratch_data(spark, tmp_path):
    write_extract(
        tmp_path, "240527", *(f"{order_id},A,settled,2,2" for order_id in range(1001))
    )
    table = create_catalog_table(
        spark,
        make_processed_rows(";".join(f"{order_id},A,1,1" for order_id in range(1001))),
    )
    dirs_before = list_checkpoint_dirs(spark)
    second_page = json.loads(day_payload(spark, "240527", str(tmp_path), table, page=2))
    assert (
        second_page["page"],
        second_page["pages"],
        second_page["volume_variance"],
    ) == (2, 2, 1001)
    assert [item["order_id"] for item in second_page["mismatched_orders"]] == [1000]
    assert list_checkpoint_dirs(spark) == dirs_before


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        urlparse(path).path.startswith(checkpoint_dir)
        for path in materialize(spark.range(3)).inputFiles()
    )
    with materialized(spark, spark.range(3)) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.is_relative_to(checkpoint_dir) and file.exists()
    assert not file.exists()


def test_only_directories_created_as_temporary_are_removed(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    fs.remove_temporary_folder(str(tmp_path))
    assert tmp_path.exists()
    with pytest.raises(FileExistsError):
        fs.make_temporary_folder(str(tmp_path))


@pytest.mark.parametrize(
    "master",
    ["yarn", "local-cluster[2,1,1024]", "spark://host:7077", "k8s://https://host:443"],
)
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)

"""Tests for reading, restoring and ingesting the landing folder."""

import gzip
import os
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.builders import (
    HEADER,
    MAY_27,
    make_processed_rows,
    create_catalog_table,
    make_df,
    sold,
    write_extract,
)
from tests.compare import to_sorted_tuples
from tests.faults import SimulatedCrash, stop_at_commit
from tieout import reconcile_day
from tieout.operators.folder import find_all_differing_items
from tieout.operators.ingest import Quarantine, ingest_folder, refresh_archive
from tieout.operators.intake import audit_folder, inferred_types, resent_differences
from tieout.sources.landing import LandingFolder, UnreadableFileError
from tieout.sources.snapshot import restore_folder
from tieout.sources.stored import StoredTable

MAY_28 = date(2024, 5, 28)
MAY_29 = date(2024, 5, 29)
WRITTEN_AT = datetime(2024, 6, 1, 12, 30)


def restore_landing_folder(spark, files, lines, **options):
    files = make_df(
        spark,
        "landing_files",
        [(name, WRITTEN_AT, header) for name, header in files.items()],
    )
    return Path(
        urlparse(
            restore_folder(files, make_df(spark, "landing_lines", lines), **options)
        ).path
    )


def test_restores_small_file_byte_for_byte(spark):
    lines = [
        (9, "a.csv", " é "),
        (-1, "a.csv", '"x,y"'),
        (4, "a.csv", ""),
        (5, "empty.csv", "x"),
        (6, "none.csv", "x"),
    ]
    folder = restore_landing_folder(
        spark, {"a.csv": "\N{BYTE ORDER MARK}h", "empty.csv": None}, lines
    )
    assert {path.name: path.read_bytes() for path in folder.glob("*.csv")} == {
        "a.csv": '\N{BYTE ORDER MARK}h\n"x,y"\n\n é \n'.encode(),
        "empty.csv": b"",
    }
    assert {file.modified_at for file in LandingFolder(spark, str(folder)).files()} == {
        WRITTEN_AT
    }


def test_large_file_is_restored_as_parts_with_headers_and_read_as_one_extract(spark):
    name = "Sales_Out_240527.csv"
    folder = restore_landing_folder(
        spark,
        {name: HEADER},
        [(n, name, f"{n},A,settled,1,1") for n in range(100)],
        part_lines=25,
    )
    parts = [part.read_text().splitlines() for part in (folder / name).glob("part-*")]
    assert len(parts) == 4 and all(
        part[0] == HEADER and len(part) < 50 for part in parts
    )
    landing = LandingFolder(spark, str(folder))
    for df in (landing.typed_rows(landing.files()), landing.inferred_rows(MAY_27)):
        assert to_sorted_tuples(df.select("business_date", "order_id")) == [
            (MAY_27, n) for n in range(100)
        ]


def test_restore_prevents_path_traversal_and_preserves_special_file_names(spark):
    names = [
        "../up.csv",
        "/etc/x.csv",
        "_SUCCESS",
        ".hidden",
        "a:b.csv",
        "*.csv",
        "plain.gz",
        "x._COPYING_",
        "",
    ]
    folder = restore_landing_folder(
        spark,
        dict.fromkeys(names, "h"),
        [(n, name, "row") for n, name in enumerate(names)],
    )
    landing = LandingFolder(spark, str(folder))
    assert to_sorted_tuples(landing.raw_rows(landing.files()).select("file_name")) == [
        (name,) for name in sorted(names)
    ]
    assert not (folder.parent / "up.csv").exists()


def test_handles_crlf_gzip_parts_and_special_characters_in_folder_name(spark, tmp_path):
    folder = tmp_path / "in [1] 100%"
    (folder / "Sales_Out_240528.csv").mkdir(parents=True)
    (folder / "Sales_Out_240527.csv").write_bytes(
        f"{HEADER}\r\n1,A,settled,1,2\r\n".encode()
    )
    (folder / "Sales_Out_240528.csv" / "part-0.csv").touch()
    (folder / "Sales_Out_240528.csv" / "part-1.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n2,B,x,3,4".encode())
    )
    landing = LandingFolder(spark, f"{folder}/")
    df = landing.typed_rows(landing.dated_files())
    assert to_sorted_tuples(df.select("business_date", "revenue", "reason")) == [
        (MAY_27, 2, None),
        (MAY_28, 4, None),
    ]


def test_reads_all_rows_across_input_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    write_extract(tmp_path, "240527", *(f"{n},A,settled,1,1" for n in range(1000)))
    landing = LandingFolder(spark, str(tmp_path))
    df = landing.typed_rows(landing.files()).selectExpr(
        "order_id", "spark_partition_id()"
    )
    order_ids, partition_ids = zip(*to_sorted_tuples(df))
    assert order_ids == tuple(range(1000)) and len(set(partition_ids)) > 5


def test_infers_schema_per_file_from_header_and_values(spark, tmp_path):
    write_extract(tmp_path, "240527", "1,007,settled,2,2.5", HEADER, "2,8,,,NaN")
    write_extract(
        tmp_path,
        "240528",
        "n/a,1.5,settled,A-1,5000000000",
        header=",".join(HEADER.split(",")[::-1]),
    )
    clean_df, reordered_df, missing_df = map(
        LandingFolder(spark, str(tmp_path)).inferred_rows, (MAY_27, MAY_28, MAY_29)
    )
    assert [dtype for _, dtype in clean_df.dtypes] == [
        "date",
        "int",
        "int",
        "string",
        "int",
        "double",
    ]
    assert to_sorted_tuples(clean_df.fillna(0, "revenue")) == [
        (MAY_27, 1, 7, "settled", 2, 2.5),
        (MAY_27, 2, 8, None, None, 0),
    ]
    assert [dtype for _, dtype in reordered_df.dtypes] == [
        "date",
        "bigint",
        "string",
        "string",
        "double",
        "string",
    ]
    assert (to_sorted_tuples(reordered_df), to_sorted_tuples(missing_df)) == (
        [(MAY_28, 5000000000, "A-1", "settled", 1.5, "n/a")],
        [],
    )


def test_maps_columns_per_part_file_header(spark, tmp_path):
    parts_dir = tmp_path / "Sales_Out_240527.csv"
    write_extract(parts_dir, "a", "1,A,settled,1,10")
    write_extract(
        parts_dir,
        "b",
        "2,A,settled,20,2",
        header="order_id,product_id,transaction_status,revenue,quantity",
    )
    table = create_catalog_table(spark, make_processed_rows("1,A,3,30"))
    assert (
        reconcile_day(spark, "240527", str(tmp_path), table).summary.first().status
        == "match"
    )
    write_extract(
        parts_dir,
        "c",
        "3,A,settled,1",
        header="order_id,product_id,transaction_status,quantity",
    )
    assert (
        reconcile_day(spark, "240527", str(tmp_path), table).summary.first().error_kind
        == "schema_mismatch"
    )


def test_every_audited_row_is_ingested_or_quarantined(spark, tmp_path):
    folder = tmp_path / "in"
    store = str(tmp_path / "store")
    long_header = f"{'n' * 2**21},{HEADER}"
    write_extract(
        folder,
        "240527",
        ",1,A,settled,1,1",
        long_header,
        ",2,A,pending,?,1",
        header=long_header,
    )
    write_extract(folder, "240528", "1;A", "1;A", header="order_id;product_id")
    (folder / "_SUCCESS").touch()
    (folder / "_notes.txt").write_text("note\nfirst\nsecond\n")
    (folder / ".upload.gz").write_bytes(gzip.compress(b"note\nthird\n"))
    landing = LandingFolder(spark, str(folder))
    assert to_sorted_tuples(
        audit_folder(landing).select("file_name", "verdict", "row_count")
    ) == [
        (".upload.gz", "foreign_name", 1),
        ("Sales_Out_240527.csv", "ok", 2),
        ("Sales_Out_240528.csv", "schema_mismatch", 2),
        ("_SUCCESS", "foreign_name", 0),
        ("_notes.txt", "foreign_name", 2),
    ]
    ingested_count = ingest_folder(landing, store).count()
    assert (
        ingested_count,
        sum(
            row.copies
            for row in Quarantine(spark, f"{store}/quarantine").read().collect()
        ),
    ) == (1, 6)
    result = reconcile_day(
        spark,
        "240527",
        str(folder),
        create_catalog_table(spark, make_processed_rows("1,A,1,1")),
    )
    assert result.summary.first().status == "match"


def test_unreadable_file_raises_in_jobs_that_cannot_report_read_errors(spark, tmp_path):
    (tmp_path / "in" / "Sales_Out_240527.csv").mkdir(parents=True)
    # Simulate a corrupt part file: plain text with a .gz extension.
    (tmp_path / "in" / "Sales_Out_240527.csv" / "part-0.csv.gz").write_text(
        "not compressed"
    )
    landing = LandingFolder(spark, f"{tmp_path}/in")
    store = f"{tmp_path}/store"
    archive_df = make_df(spark, "extract_rows", [])
    args_by_job = {audit_folder: [], inferred_types: [], ingest_folder: [store]}
    for job, args in (
        args_by_job
        | {resent_differences: [archive_df], refresh_archive: [archive_df, store]}
    ).items():
        with pytest.raises(UnreadableFileError, match="Sales_Out_240527"):
            job(landing, *args)
    with pytest.raises(UnreadableFileError, match="2024-05-27"):
        find_all_differing_items(spark, landing.path, create_catalog_table(spark, []))


def test_ingests_each_file_version_exactly_once(spark, tmp_path, monkeypatch):
    folder = tmp_path / "in"
    store = str(tmp_path / "store")
    landing = LandingFolder(spark, str(folder))
    quarantine = Quarantine(spark, f"{store}/quarantine")
    write_extract(
        folder, "240527", "1,A,settled,1,1", "1,A,settled,1,1", "2,A,settled,?,1"
    )

    def ingest_orders():
        return to_sorted_tuples(
            ingest_folder(landing, store).select("business_date", "order_id")
        )

    with stop_at_commit(monkeypatch, "/rows"), pytest.raises(SimulatedCrash):
        ingest_orders()
    assert ingest_orders() == [(MAY_27, 1), (MAY_27, 1)]
    assert to_sorted_tuples(quarantine.read()) == [
        ("Sales_Out_240527.csv", "2,A,settled,?,1", "bad_quantity", 1, True)
    ]

    initial_files = ingest_folder(landing, store).inputFiles()
    assert all("/business_date=2024-05-27/" in path for path in initial_files)
    write_extract(folder, "240528", "3,A,pending,1,1")
    assert ingest_orders() == [(MAY_27, 1), (MAY_27, 1), (MAY_28, 3)]
    assert set(initial_files) < set(ingest_folder(landing, store).inputFiles())

    write_extract(folder, "240527", "2,A,settled,5,1")
    assert ingest_orders() == [(MAY_27, 2), (MAY_28, 3)]
    assert to_sorted_tuples(quarantine.read()) == []

    write_extract(folder, "240527", "2,A", header="order_id,product_id")
    assert ingest_orders() == [(MAY_28, 3)]


def test_refresh_overwrites_date_partitions_atomically(spark, tmp_path, monkeypatch):
    folder = tmp_path / "in"
    store = str(tmp_path / "copy")
    archive_df = make_df(
        spark,
        "extract_rows",
        sold("1,A,1,1; 2,A,1,1") + sold("3,A,1,1", MAY_28) + sold("4,A,1,1", MAY_29),
    )
    landing = LandingFolder(spark, str(folder))
    archive_copy = StoredTable(spark, store)
    refresh_archive(landing, archive_df, store)
    unchanged_files = archive_copy.read([MAY_29]).inputFiles()
    os.utime(
        write_extract(folder, "240527", "7,A,settled,2,3", "8,A,pending,?,1"), (0, 0)
    )
    write_extract(folder, "240528")
    write_extract(folder, "240529", "9,A,settled,?,1")

    with stop_at_commit(monkeypatch, "/copy"), pytest.raises(SimulatedCrash):
        refresh_archive(landing, archive_df, store)
    assert to_sorted_tuples(archive_copy.read()) == to_sorted_tuples(archive_df)
    for _ in range(2):
        assert to_sorted_tuples(refresh_archive(landing, archive_df, store)) == [
            (MAY_27, "landing", 2, 1, 2, 3),
            (MAY_28, "landing", 1, 0, 0, 0),
            (MAY_29, "archive", 1, 1, 1, 1),
        ]
        assert to_sorted_tuples(archive_copy.read()) == sold("4,A,1,1", MAY_29) + sold(
            "7,A,2,3", at=datetime(1970, 1, 1)
        )
    assert archive_copy.read([MAY_29]).inputFiles() == unchanged_files

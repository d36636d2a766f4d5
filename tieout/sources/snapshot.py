"""Restore a landing folder snapshot to files so that any folder-based job can run on it.

A snapshot consists of two tables: ``files`` (file_name, modified_at, header_line) and ``lines`` (line_id,
file_name, line_text).
"""

from functools import partial
from itertools import accumulate, count
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tieout.sources.filesystem import FileSystem
from tieout.sources.landing import Folder, NameFilter, any_name, encode_file_name
from tieout.sources.scratch import create_scratch_folder
from tieout.sources.tables import InputTables, create_lookup_df, create_local_df

SMALLEST_PART_LINES = 100_000
LARGEST_PART_LINES = 5_000_000


def restored_landing(tables: InputTables, wanted: NameFilter = any_name) -> str:
    """Restore the files matching ``wanted`` from the snapshot in the input tables and return the folder path."""
    return restore_folder(
        tables.read("landing_files"), tables.read("landing_lines"), wanted
    )


def lazy_landing_folder(tables: InputTables) -> Folder:
    """Return a callable that restores the landing folder once the job knows which days it needs."""
    return partial(restored_landing, tables)


def restore_headers(files_df: DataFrame, wanted: NameFilter = any_name) -> str:
    """Write header-only copies of the matching files to a new scratch folder, for jobs that read no data rows."""
    folder = create_scratch_folder(files_df.sparkSession, "landing")
    _finalize_files(
        FileSystem(files_df.sparkSession, folder),
        _collect_file_listing(files_df, wanted),
        {},
        folder,
    )
    return folder


def restore_folder(
    files_df: DataFrame,
    lines: DataFrame,
    wanted: NameFilter = any_name,
    part_lines: int | None = None,
) -> str:
    """Write the files matching ``wanted`` to a new scratch folder and return its path.

    The file name filter is pushed down to the scan of ``lines``. Files with up to ``part_lines`` lines are restored
    byte for byte. Larger files become directories of part files, each with a header and written by a separate task.
    Lines that belong to unlisted or zero-byte files are dropped.
    """
    spark = files_df.sparkSession
    listing = _collect_file_listing(files_df, wanted)
    lines = lines.filter(
        F.col("file_name").isin(
            [file.file_name for file in listing if file.header_line is not None]
        )
    )
    line_counts = dict(lines.groupBy("file_name").count().collect())
    data_files = [file for file in listing if file.file_name in line_counts]
    total_lines = sum(line_counts.values())
    cores = spark.sparkContext.defaultParallelism
    part_lines = part_lines or min(
        max(total_lines // (2 * cores), SMALLEST_PART_LINES), LARGEST_PART_LINES
    )
    n_parts = [ceil(line_counts[file.file_name] / part_lines) for file in data_files]

    root = create_scratch_folder(spark, "landing")
    fs = FileSystem(spark, root)
    staging = f"{root}/staging"
    folder = f"{root}/files"
    staged_paths = {}
    if data_files:
        _write_parts(
            data_files,
            n_parts,
            lines,
            max(min(cores, sum(n_parts)), ceil(total_lines / part_lines)),
            staging,
        )
    for file_no, file in enumerate(data_files):
        path = f"{staging}/file_no={file_no}"
        staged_paths[file.file_name] = (
            path if n_parts[file_no] > 1 else f"{path}/{fs.names(path)[0]}"
        )
    fs.make_folder(folder)
    _finalize_files(fs, listing, staged_paths, folder)
    return folder


def _collect_file_listing(files_df: DataFrame, wanted: NameFilter) -> list[Row]:
    """Collect the matching files' metadata. Like any Spark file listing, it is held in driver memory."""
    return [file for file in files_df.collect() if wanted(file.file_name)]


def _finalize_files(
    fs: FileSystem, listing: list[Row], staged_paths: dict[str, str], folder: str
) -> None:
    for file in listing:
        path = f"{folder}/{encode_file_name(file.file_name)}"
        if file.file_name in staged_paths:
            fs.move(staged_paths[file.file_name], path)
        else:
            fs.write_new(
                path, "" if file.header_line is None else f"{file.header_line}\n"
            )
        fs.set_modified(path, file.modified_at)


def _write_parts(
    listing: list[Row], n_parts: list[int], lines: DataFrame, n_tasks: int, staging: str
) -> None:
    """Write part files, assigning them to tasks round-robin so that no task gets two parts of the same file."""
    indexed_files = zip(listing, count(), accumulate(n_parts, initial=0), n_parts)
    specs = [
        (file.file_name, file_no, file.header_line, offset, size)
        for file, file_no, offset, size in indexed_files
    ]
    schema = (
        "file_name string, file_no int, header_line string, first_part int, parts int"
    )
    files_df = create_lookup_df(lines.sparkSession, specs, schema)
    headers_df = create_local_df(lines.sparkSession, specs, schema).selectExpr(
        "file_no",
        "explode(sequence(first_part, first_part + parts - 1)) AS part",
        "header_line AS line_text",
    )
    data_df = lines.join(files_df, "file_name").selectExpr(
        "file_no",
        "first_part + pmod(hash(line_id), parts) AS part",
        "line_id",
        "line_text",
    )
    (
        data_df.unionByName(headers_df, allowMissingColumns=True)
        .repartitionById(n_tasks, F.col("part") % n_tasks)
        .sortWithinPartitions("file_no", F.asc_nulls_first("line_id"))
        .select("file_no", "line_text")
        .write.partitionBy("file_no")
        .text(staging, compression="none")
    )

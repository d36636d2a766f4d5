"""Read the landing folder, which holds one CSV extract per day and possibly unrelated files.

An extract is a single file or, when large, a directory of part files, each with a header. Only listings and headers
are read on the driver. Rows from all files are then read in one splittable text scan and parsed using the header of
their own file or part. Spark's CSV reader would map columns by position across all files, silently swapping them
in a file whose producer reordered them.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from hashlib import sha256
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.conventions import EXTRACT_COLUMNS
from tieout.functions import csv_fields
from tieout.functions.dates import EXTRACT_PATTERN, parse_date_token
from tieout.functions.text import evaluate_once
from tieout.sales import DATE_COLUMN
from tieout.sources.filesystem import FileInfo, FileSystem, is_hidden, escape_glob
from tieout.sources.scratch import create_scratch_folder
from tieout.sources.tables import create_lookup_df, create_local_df

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

type NameFilter = Callable[[str], bool]

# A folder path, or a function that fetches matching files (e.g. from a snapshot) and returns their folder.
type Folder = str | Callable[[NameFilter], str]

_SAFE_NAME_PATTERN = re.compile(
    r"[A-Za-z0-9][A-Za-z0-9 ()_.-]*\.(csv|txt|tmp|bak)", re.IGNORECASE | re.ASCII
)
_ENCODED_NAME_PATTERN = re.compile(r"%%(.*)%%")


def encode_file_name(name: str) -> str:
    """Return a safe name for writing a text file.

    Names that could allow path traversal, or that Spark might treat as hidden or compressed, are percent-encoded.
    They are decoded when the folder is listed.
    """
    return name if _SAFE_NAME_PATTERN.fullmatch(name) else f"%%{quote(name, safe='')}%%"


def name_token(name: str) -> str | None:
    """Return the six-digit date token if the name fully matches the extract pattern, otherwise None."""
    match = re.fullmatch(EXTRACT_PATTERN, name)
    return match[1] if match else None


def parse_file_date(name: str) -> date | None:
    """Parse an extract's business date from its file name, the only source of that date."""
    return parse_date_token(name_token(name))


def any_name(name: str) -> bool:
    return True


def build_extract_name_filter(days: Iterable[date | None] | None = None) -> NameFilter:
    """Build a filter for extract names on ``days`` (all if None). Request values are never used to build paths."""
    day_set = None if days is None else set(days)
    return lambda name: (day := parse_file_date(name)) is not None and (
        day_set is None or day in day_set
    )


class UnreadableFileError(OSError):
    """Raised when a landing file cannot be opened and the job cannot report the error in its output."""


@dataclass(frozen=True)
class FilePart:
    """A physical file that has at least a header."""

    path: str
    modified_at: datetime
    header: str

    @cached_property
    def columns(self) -> list[str]:
        return csv_fields.split_header(self.header)

    @cached_property
    def positions(self) -> dict[str, int | None]:
        """The header index of each required column (case-insensitive). Duplicate names use the first occurrence."""
        names = [column.lower() for column in self.columns]
        return {
            column: names.index(column) if column in names else None
            for column in EXTRACT_COLUMNS
        }


@dataclass(frozen=True)
class LandingFile:
    """File metadata available without reading data rows. An empty file has no ``parts``."""

    name: str
    path: str
    size: int = 0
    modified_at: datetime | None = None
    parts: tuple[FilePart, ...] = ()
    read_error: str | None = None

    @property
    def day(self) -> date | None:
        return parse_file_date(self.name)

    @property
    def columns(self) -> list[str]:
        return self.parts[0].columns if self.parts else []

    @cached_property
    def missing_columns(self) -> list[str]:
        """The required columns missing from at least one part."""
        missing = {
            column
            for part in self.parts
            for column, position in part.positions.items()
            if position is None
        }
        return sorted(missing if self.parts else EXTRACT_COLUMNS)

    @property
    def is_extract(self) -> bool:
        """Whether the file has a valid date in its name, is readable and has all required columns."""
        return self.day is not None and not self.read_error and not self.missing_columns

    @property
    def edition(self) -> str:
        """A version identifier that changes when the file, or one of its parts, is redelivered."""
        return f"{self.size} bytes at {max((part.modified_at for part in self.parts), default=self.modified_at)}"


class LandingFolder:
    """Lists the files under ``path`` and reads their rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self._fs = FileSystem(spark, path)

    def listing(self, name_filter: NameFilter = any_name) -> list[LandingFile]:
        """List matching files, including empty, hidden and unreadable ones. A missing folder gives an empty list."""
        paths = {}
        for entry in self._fs.names(self.path, hidden=True):
            encoded = _ENCODED_NAME_PATTERN.fullmatch(entry)
            name = unquote(encoded[1]) if encoded else entry
            if name_filter(name):
                paths[name] = f"{self.path}/{entry}"
        with ThreadPoolExecutor(max_workers=8) as pool:
            return list(pool.map(self._inspect, paths, paths.values()))

    def files(self, name_filter: NameFilter = any_name) -> list[LandingFile]:
        """Return the :meth:`listing`, raising :class:`UnreadableFileError` if any matching file is unreadable."""
        files = self.listing(name_filter)
        if failures := [
            f"{file.path}: {file.read_error}" for file in files if file.read_error
        ]:
            raise UnreadableFileError("; ".join(failures))
        return files

    def extracts(self, days: Iterable[date | None] | None = None) -> list[LandingFile]:
        """Return the :meth:`files` for ``days`` (all if None) that have every required column."""
        return [
            file
            for file in self.files(build_extract_name_filter(days))
            if file.is_extract
        ]

    def dated_files(self, days: Iterable[date] | None = None) -> list[LandingFile]:
        """List the files for ``days`` (all if None). The caller is responsible for reporting each ``read_error``."""
        return self.listing(build_extract_name_filter(days))

    def raw_rows(self, files: Sequence[LandingFile]) -> DataFrame:
        """Read all data lines, skipping blank lines and every occurrence of the header.

        Columns: ``line_text``, its parsed ``fields``, and the file metadata ``file_name``, ``business_date``,
        ``modified_at``, ``header_fields`` and ``<column>_at`` (the index of each required column).
        """
        parts = {
            self._visible_uri(part): (file, part)
            for file in files
            for part in file.parts
        }
        line = F.col("line_text")
        # Headers can be arbitrarily long, so the lookup holds their length and digest instead of the full text.
        # Few lines match on length and prefix, so few need hashing.
        content = F.when(
            line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))
        ).otherwise(line)
        maybe_header = (
            F.octet_length(content) == F.col("header_bytes")
        ) & content.startswith(F.col("header_start"))
        is_data_row = (F.trim(line) != "") & ~(
            maybe_header & (F.sha2(content, 256) == F.col("header_digest"))
        )
        unknown_header_error = F.raise_error(
            F.format_string("%s was read, but its header is not known", "uri")
        )
        return (
            self._lines(list(parts))
            .join(self._layouts(parts), "uri", "left")
            .filter(
                F.when(F.isnull("file_name"), unknown_header_error).otherwise(
                    is_data_row
                )
            )
            .withColumn("fields", evaluate_once(csv_fields.split_line(line)))
            .drop("uri", "header_bytes", "header_start", "header_digest")
        )

    def typed_rows(self, files: Sequence[LandingFile]) -> DataFrame:
        """Parse rows into the five typed columns and add a rejection ``reason`` (null for valid rows)."""
        text = {
            name: csv_fields.get_field(F.col("fields"), F.col(f"{name}_at"))
            for name in EXTRACT_COLUMNS
        }
        numeric_fields = F.struct(
            csv_fields.parse_order_id(text["order_id"]).alias("order_id"),
            csv_fields.parse_amount(text["quantity"]).alias("quantity"),
            csv_fields.parse_amount(text["revenue"]).alias("revenue"),
        )
        reason = (
            F.when(F.isnull(DATE_COLUMN), "bad_file_name")
            .when(F.col("lacks_columns"), "schema_mismatch")
            .when(F.isnull("order_id") & text["order_id"].isNotNull(), "bad_order_id")
            .when(
                F.isnull("quantity") & (text["quantity"] != csv_fields.NOT_A_NUMBER),
                "bad_quantity",
            )
            .when(
                F.isnull("revenue") & (text["revenue"] != csv_fields.NOT_A_NUMBER),
                "bad_revenue",
            )
        )
        return (
            self.raw_rows(files)
            .withColumn("numbers", evaluate_once(numeric_fields))
            .select(
                "*",
                "numbers.*",
                *(
                    text[name].alias(name)
                    for name in ("product_id", "transaction_status")
                ),
            )
            .select(
                "file_name",
                "modified_at",
                "line_text",
                DATE_COLUMN,
                *EXTRACT_COLUMNS,
                reason.alias("reason"),
            )
        )

    def inferred_rows(self, day: date | None) -> DataFrame:
        """Read the required columns of one day's extract, inferring the narrowest type for each from its values.

        Intended for exploration. Reconciliation uses :meth:`typed_rows` because schema inference needs an extra pass
        and a single ``n/a`` would turn a measure into a string column. All-null columns are typed as strings, and a
        day without an extract returns an empty DataFrame.
        """
        fields = (
            csv_fields.get_field(F.col("fields"), F.col(f"{name}_at")).alias(name)
            for name in EXTRACT_COLUMNS
        )
        df = self.raw_rows(self.extracts([day])).select(DATE_COLUMN, *fields)
        ranks = (
            F.max(F.when(F.isnotnull(name), csv_fields.infer_type_rank(F.col(name))))
            for name in EXTRACT_COLUMNS
        )
        types = [
            "string" if rank is None else csv_fields.INFERRED_TYPES[rank]
            for rank in df.agg(*ranks).first()
        ]
        return df.withColumns(
            {
                name: F.col(name).cast(dtype)
                for name, dtype in zip(EXTRACT_COLUMNS, types)
            }
        )

    def entry_of(self) -> Column:
        """Return the URI-encoded name of the top-level file or directory that a scanned file belongs to."""
        relative_path = F.substr(
            "_metadata.file_path", F.lit(len(self._fs.uri(self.path).rstrip("/")) + 2)
        )
        return F.substring_index(relative_path, "/", 1)

    def blamed_file(
        self, error: Exception, files: Sequence[LandingFile]
    ) -> LandingFile | None:
        """Return the file named in a ``FAILED_READ_FILE`` error, or None if there is no match."""
        match = re.search(r"\[FAILED_READ_FILE[^\]]*\].*", str(error))
        return next(
            (
                file
                for file in files
                if match and self._fs.uri(file.path).partition(":/")[2] in match[0]
            ),
            None,
        )

    def _inspect(self, name: str, path: str) -> LandingFile:
        try:
            info = self._fs.info(path)
            return LandingFile(
                name, path, info.size, info.modified_at, tuple(self._parts(info))
            )
        except Py4JJavaError as error:
            return LandingFile(name, path, read_error=error.java_exception.toString())

    def _parts(self, info: FileInfo) -> Iterator[FilePart]:
        """Yield non-empty part files recursively. Hidden entries in a directory are writer markers and are skipped."""
        if info.is_folder:
            for name in self._fs.names(info.path):
                yield from self._parts(self._fs.info(f"{info.path}/{name}"))
        elif (line := self._fs.first_line(info.path)) is not None:
            yield FilePart(
                info.path, info.modified_at, line.removeprefix(BYTE_ORDER_MARK)
            )

    def _visible_uri(self, part: FilePart) -> str:
        """Return a URI Spark can read. Spark readers skip hidden files, so those are copied to scratch space."""
        if not is_hidden(part.path.rpartition("/")[2]):
            return self._fs.uri(part.path)
        copy_path = f"{create_scratch_folder(self.spark, 'hidden')}/lines.txt"
        target_fs = FileSystem(self.spark, copy_path)
        self._fs.copy_text(part.path, target_fs, copy_path)
        return target_fs.uri(copy_path)

    def _lines(self, uris: Sequence[str]) -> DataFrame:
        if not uris:
            return create_local_df(self.spark, [], "uri string, line_text string")
        lines_df = self.spark.read.text([escape_glob(unquote(uri)) for uri in uris])
        return lines_df.select(
            F.col("_metadata.file_path").alias("uri"), F.col("value").alias("line_text")
        )

    def _layouts(self, parts: dict[str, tuple[LandingFile, FilePart]]) -> DataFrame:
        rows = [
            (
                uri,
                file.name,
                file.day,
                file.modified_at,
                bool(file.missing_columns),
                len(part.header.encode()),
                part.header[:8],
                sha256(part.header.encode()).hexdigest(),
                len(part.columns),
                *part.positions.values(),
            )
            for uri, (file, part) in parts.items()
        ]
        positions_ddl = ", ".join(f"{name}_at int" for name in EXTRACT_COLUMNS)
        return create_lookup_df(
            self.spark,
            rows,
            f"uri string, file_name string, {DATE_COLUMN} date, modified_at timestamp_ntz, lacks_columns boolean, "
            f"header_bytes int, header_start string, header_digest string, header_fields int, {positions_ddl}",
        )

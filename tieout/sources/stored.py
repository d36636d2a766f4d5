"""Result tables with atomic updates on plain Parquet.

Overwriting Parquet in place deletes before it renames, so a job that fails in between loses data. Here
every write goes to a new folder and becomes visible once a small commit file listing the active folders
is published. The job's bookmark is stored in the same file, so data and bookmark are committed atomically.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from time import monotonic
from typing import Any, Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieout.sources.filesystem import FileSystem, escape_glob
from tieout.sources.scratch import materialized
from tieout.sources.tables import create_local_df

RETENTION_SECONDS = 6 * 3600

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Commit:
    """Metadata for a table snapshot: its schema, the folder of each partition and the writer's bookmark."""

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, str] = field(default_factory=dict)
    bookmark: dict[str, Any] = field(default_factory=dict)

    @property
    def versions(self) -> set[str]:
        """The write versions referenced by this commit."""
        return {folder.partition("/")[0] for folder in self.folders.values()}


class StoredTable:
    """A single-writer table stored at ``path``, optionally partitioned by one column.

    A long-running writer, such as a streaming query, would accumulate obsolete folders. Each instance therefore deletes
    the folders it wrote once they have been unreferenced for ``RETENTION_SECONDS``, which gives readers time to finish.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._fs = FileSystem(spark, path)
        self._known = _Commit()
        self._own_last_used: dict[str, float] = {}

    def exists(self) -> bool:
        return self._latest().number > 0

    def created(self, schema: StructType) -> Self:
        """Create an empty table if it doesn't exist yet, and return ``self``."""
        if not self.exists():
            self._publish(_Commit(1, schema.jsonValue()))
        return self

    def bookmark(self) -> dict[str, Any]:
        """Return the job progress stored in the latest commit, or an empty dict if there is none."""
        return dict(self._latest().bookmark)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes don't affect the result."""
        commit = self._latest()
        if not commit.number:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._rows(commit, partitions)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable | None = None,
        *,
        bookmark: Mapping[str, Any] | None = None,
        check: Callable[[DataFrame], None] | None = None,
        clustered: bool = False,
    ) -> None:
        """Atomically overwrite the whole table, or the listed ``partitions``, with ``df``.

        A listed partition with no rows in ``df`` becomes empty. ``check`` receives the resulting table before the
        commit and can abort it by raising. Unless already ``clustered``, rows are rebalanced by the partition column,
        so that a small partition produces one file and a large one is split across tasks.
        """
        previous = self._latest()
        replaced = (
            previous.folders.keys() if partitions is None else _labels(partitions)
        )
        if self.partition_by and not clustered:
            df = df.hint("rebalance", self.partition_by)
        written = self._write(df)
        if partitions is not None and written.keys() - replaced:
            raise ValueError(
                f"rows fall outside the replaced partitions: {sorted(written.keys() - replaced)}"
            )
        unchanged = {
            label: folder
            for label, folder in previous.folders.items()
            if label not in replaced
        }
        bookmark = previous.bookmark if bookmark is None else dict(bookmark)
        commit = _Commit(
            previous.number + 1, df.schema.jsonValue(), unchanged | written, bookmark
        )
        if check:
            check(self._rows(commit))
        self._publish(commit)
        self._retire(previous.versions | commit.versions)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        bookmark: Mapping[str, Any] | None = None,
    ) -> None:
        """Insert or replace rows by their non-null keys.

        This rewrites the whole table, which suits results with one row per day or hour.
        """
        if not self._latest().folders:
            self.replace(df, bookmark=bookmark)
            return
        with materialized(self.spark, df) as updates_df:
            self.replace(
                self.read()
                .join(updates_df, list(keys), "left_anti")
                .unionByName(updates_df),
                bookmark=bookmark,
            )

    def unused_folders(self) -> list[str]:
        """List folders of obsolete or uncommitted writes. Those from earlier runs are left to the owner's retention policy."""
        active_versions = self._latest().versions
        all_versions = (
            name for name in self._fs.names(self.path) if name.startswith("write=")
        )
        return [
            f"{self.path}/{name}"
            for name in all_versions
            if name not in active_versions
        ]

    def _write(self, df: DataFrame) -> dict[str, str]:
        version = f"write={uuid4().hex}"
        folder = f"{self.path}/{version}"
        df.write.parquet(folder, partitionBy=self.partition_by)
        self._own_last_used[version] = monotonic()
        if not self.partition_by:
            return {"": version}
        return {
            unquote(name.partition("=")[2]): f"{version}/{name}"
            for name in self._fs.names(folder)
        }

    def _rows(self, commit: _Commit, partitions: Iterable | None = None) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        labels = (
            commit.folders.keys()
            if partitions is None
            else commit.folders.keys() & _labels(partitions)
        )
        if not labels:
            return create_local_df(self.spark, [], schema)
        paths = [
            escape_glob(f"{self.path}/{commit.folders[label]}")
            for label in sorted(labels)
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(schema.names)
        )

    def _latest(self) -> _Commit:
        """Return the latest commit. Numbers are consecutive, so commits are listed only if the cached one has a successor."""
        if self._fs.exists(self._commit_file(self._known.number + 1)):
            name = self._fs.last_name(f"{self.path}/_commits", "[0-9]*.json")
            self._known = _Commit(
                **json.loads(self._fs.first_line(f"{self.path}/_commits/{name}"))
            )
        return self._known

    def _publish(self, commit: _Commit) -> None:
        temp_path = f"{self.path}/_commits/_draft-{uuid4().hex}"
        self._fs.write_new(temp_path, json.dumps(asdict(commit)))
        self._fs.move(temp_path, self._commit_file(commit.number))
        self._known = commit

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/_commits/{number:010}.json"

    def _retire(self, recent_versions: set[str]) -> None:
        for version, last_used in list(self._own_last_used.items()):
            if version in recent_versions:
                self._own_last_used[version] = monotonic()
            elif monotonic() - last_used >= RETENTION_SECONDS:
                self._fs.remove_own_folder(f"{self.path}/{version}")
                del self._own_last_used[version]


def _labels(partitions: Iterable) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in partitions}

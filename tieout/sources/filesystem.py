"""Listing, renaming and small reads on any file system accessible to the Spark session."""

import re
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timedelta

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_EPOCH = datetime(1970, 1, 1)
_MILLISECOND = timedelta(milliseconds=1)


@dataclass(frozen=True)
class FileInfo:
    path: str
    is_folder: bool
    size: int
    modified_at: datetime


def escape_glob(path: str) -> str:
    """Escape glob characters such as ``*`` so that Spark readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark readers skip a file with this name, even when its path is passed explicitly."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``. Timestamps are naive UTC datetimes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop = spark._jvm.org.apache.hadoop
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = hadoop.fs.Path
        self._text = hadoop.io.Text
        self._line_reader = hadoop.util.LineReader
        self._codecs = hadoop.io.compress.CompressionCodecFactory(conf)
        self._fs = self._path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str, hidden: bool = False) -> list[str]:
        """Return a folder's sorted entry names, excluding those Spark readers skip unless ``hidden`` is set."""
        statuses = (
            self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if hidden or not is_hidden(name))

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last name in a folder that matches a glob pattern, or None."""
        matches = self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def info(self, path: str) -> FileInfo:
        """Return metadata for a path. A folder's size is the total size of its contents."""
        status = self._fs.getFileStatus(self._path(path))
        is_folder = status.isDirectory()
        size = (
            self._fs.getContentSummary(status.getPath()).getLength()
            if is_folder
            else status.getLen()
        )
        return FileInfo(
            path, is_folder, size, _EPOCH + status.getModificationTime() * _MILLISECOND
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, as Spark reports it in ``_metadata.file_path``."""
        return (
            self._path(self._fs.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def first_line(self, path: str) -> str | None:
        """Return the first line of a plain or compressed text file, or None if the file is empty."""
        line = self._text()
        with closing(self._open(path)) as stream:
            bytes_read = self._line_reader(stream).readLine(line)
        return line.toString() if bytes_read else None

    def copy_text(self, path: str, target: "FileSystem", destination: str) -> None:
        """Copy a file to a new path, decompressing it if necessary."""
        with closing(self._open(path)) as stream, closing(
            target._fs.create(self._path(destination), False)
        ) as out:
            stream.transferTo(out)

    def write_new(self, path: str, content: str | bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a folder that is deleted on application exit, failing if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))

    def remove_temporary_folder(self, path: str) -> None:
        """Delete a folder created by :meth:`make_temporary_folder` before exit. No-op for any other path."""
        if self._fs.cancelDeleteOnExit(self._path(path)):
            self.remove_own_folder(path)

    def remove_own_folder(self, path: str) -> None:
        """Recursively delete a folder. The caller must have created it, under a new name, in this application run."""
        self._fs.delete(self._path(path), True)

    def move(self, path: str, destination: str) -> None:
        """Rename a path, failing if the destination already exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._fs.rename(self._path(path), self._path(destination)):
            raise OSError(f"could not move {path} to {destination}")

    def set_modified(self, path: str, modified_at: datetime) -> None:
        self._fs.setTimes(self._path(path), (modified_at - _EPOCH) // _MILLISECOND, -1)

    def _open(self, path: str) -> JavaObject:
        hadoop_path = self._path(path)
        codec = self._codecs.getCodec(hadoop_path)
        stream = self._fs.open(hadoop_path)
        return codec.createInputStream(stream) if codec else stream

"""Helpers for running NumPy kernels on size-bounded Arrow chunks in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.llm.arrays import slice_by_weight, find_runs
from tieout.session import session_settings
from tieout.sources.filesystem import FileSystem
from tieout.sources.scratch import create_application_folder, materialize_result

# A kernel maps an input chunk to its output columns, in output schema order.
type Kernel = Callable[[pa.RecordBatch], Sequence]

# Small enough for a kernel's arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18

# Every step writes its output to a table, so its shuffle files are safe to clean up.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to decode: replace null with an empty string and invalid UTF-8 with the replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def run_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Run steps that write intermediate tables, keeping only the final result on shared storage."""
    with session_settings(spark, _LOW_DISK_USAGE_CONF):
        return materialize_result(spark, steps)


def map_chunks(
    df: DataFrame, kernel: Kernel, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply a kernel to a DataFrame in chunks of approximately ``chunk_bytes`` bytes."""
    arrow_schema = prepare_tasks(df.sparkSession, schema)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, chunk_bytes):
            yield to_record_batch(kernel(chunk), arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    schema: str,
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """Apply a kernel to chunks of complete groups, sorted by ``keys`` and ``order``. Keys must be non-null integers.

    Small groups are batched into a single kernel call. The caller must bound the group size.
    """
    arrow_schema = prepare_tasks(df.sparkSession, schema)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _align_batches_to_groups(split_batches(batches), keys):
            yield to_record_batch(kernel(chunk), arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(apply_kernel, schema)
    )


def prepare_tasks(spark: SparkSession, schema: str) -> pa.Schema:
    """Ship this package to the executors once per SparkContext, and convert the DDL ``schema`` to an Arrow schema."""
    if spark.sparkContext not in _CONTEXTS_WITH_PACKAGE:
        path = f"{create_application_folder(spark, 'code')}/tieout.zip"
        FileSystem(spark, path).write_new(path, _zip_package())
        spark.sparkContext.addPyFile(path)
        _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)
    return to_arrow_schema(StructType.fromDDL(schema))


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of approximately ``chunk_bytes`` bytes."""
    for batch in batches:
        row_sizes = np.full(len(batch), 8 * batch.num_columns)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slice_by_weight(row_sizes, chunk_bytes)
        )


def to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must be numeric and contain no nulls."""
    return [batch[name].to_numpy() for name in names]


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_key = [], None
    for batch in batches:
        key_columns = numbers(batch, *keys)
        last_group_start = int(find_runs(*key_columns)[0][-1])
        last_key = [column[-1] for column in key_columns]
        if last_key != buffered_key:
            if buffer or last_group_start:
                yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer, buffered_key = [], last_key
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _zip_package() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()

"""Read input tables and build small DataFrames from file listings or other metadata."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_LIMIT_BYTES = 32 * 2**20


@dataclass(frozen=True)
class InputTables:
    """The input tables in one folder, each a Parquet file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def sides(self) -> tuple[DataFrame, DataFrame]:
        """Return the source (archived extract rows) and the target (processed rows)."""
        return self.read("extract_rows"), self.read("processed_rows")

    def archive(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the source, the target and the extract delivery log."""
        return *self.sides(), self.read("extract_deliveries")

    def in_catalog(self, name: str) -> str:
        """Register a table as a temporary view and return the view name."""
        view_name = f"{name}_{sha256(str(self.folder).encode()).hexdigest()[:12]}"
        self.read(name).createOrReplaceTempView(view_name)
        return view_name


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so that reading it doesn't start a Python worker."""
    return _from_arrow(spark, rows, schema)[0]


def create_lookup_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a lookup table like :func:`create_local_df`, with a broadcast hint if its measured size is within the limit."""
    df, size_bytes = _from_arrow(spark, rows, schema)
    return F.broadcast(df) if size_bytes <= BROADCAST_LIMIT_BYTES else df


def _from_arrow(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> tuple[DataFrame, int]:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema), arrow_table.nbytes

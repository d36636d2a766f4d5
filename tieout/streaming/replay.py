"""Replay historical data to a streaming job in arrival order, to backfill its state or test it.

The replay functions are generators. Each iteration delivers the next chunk (wave) of history, and the
caller then runs its job, which resumes from its checkpoint.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import timestamp_ntz_lit
from tieout.sources.filesystem import FileSystem
from tieout.sources.landing import build_extract_name_filter
from tieout.sources.scratch import create_scratch_folder
from tieout.sources.snapshot import restore_folder
from tieout.streaming.runner import FILE_SOURCE_OPTIONS

ROWS_PER_STATE_PARTITION = 10_000_000


def replay_rows(
    feeds: Sequence[tuple[DataFrame, str]], waves: int = 2
) -> Iterator[list[DataFrame]]:
    """Yield one stream per (DataFrame, time column) pair. Waves are equal time ranges shared by all feeds."""
    spark = feeds[0][0].sparkSession
    root = create_scratch_folder(spark, "replay")
    fs = FileSystem(spark, root)
    event_times = reduce(
        DataFrame.union,
        (df.select(F.col(time_column).alias("time")) for df, time_column in feeds),
    )
    min_time, max_time = event_times.agg(F.min("time"), F.max("time")).first()
    boundaries = [
        min_time + (max_time - min_time) * wave / waves
        for wave in range(1, waves)
        if min_time
    ]

    streams = []
    for feed_index, (df, time_column) in enumerate(feeds):
        wave = sum(
            (
                (F.col(time_column) >= timestamp_ntz_lit(boundary)).cast("int")
                for boundary in boundaries
            ),
            F.lit(0),
        )
        # Write each wave separately, because a partitioned write would sort all of a task's rows in memory.
        for wave_index in range(waves):
            if not (wave_df := df.filter(wave == wave_index)).isEmpty():
                wave_df.write.parquet(f"{root}/held-{feed_index}/wave={wave_index}")
        fs.make_folder(f"{root}/arrived-{feed_index}")
        streams.append(
            spark.readStream.schema(df.schema)
            .options(**FILE_SOURCE_OPTIONS)
            .parquet(f"{root}/arrived-{feed_index}")
        )
    for wave in range(waves):
        for feed_index in range(len(feeds)):
            if fs.exists(staging_folder := f"{root}/held-{feed_index}/wave={wave}"):
                fs.move(staging_folder, f"{root}/arrived-{feed_index}/{wave}")
        yield streams


def estimate_state_partitions(feeds: Sequence[tuple[DataFrame, str]]) -> int:
    """Estimate the partitions needed for one state entry per row. Each adds a state store and a commit per batch."""
    row_count = sum(df.count() for df, _ in feeds)
    return max(
        feeds[0][0].sparkSession.sparkContext.defaultParallelism,
        row_count // ROWS_PER_STATE_PARTITION,
    )


def replay_files(files: DataFrame, lines: DataFrame, waves: int = 2) -> Iterator[str]:
    """Move a landing snapshot's dated files into a folder, oldest first, yielding the folder after each wave."""
    spark = files.sparkSession
    staging_folder = restore_folder(files, lines, build_extract_name_filter())
    landing_folder = create_scratch_folder(spark, "arrivals")
    fs = FileSystem(spark, landing_folder)
    names = sorted(
        fs.names(staging_folder),
        key=lambda name: fs.info(f"{staging_folder}/{name}").modified_at,
    )
    for wave in range(waves):
        for name in names[
            len(names) * wave // waves : len(names) * (wave + 1) // waves
        ]:
            fs.move(f"{staging_folder}/{name}", f"{landing_folder}/{name}")
        yield landing_folder

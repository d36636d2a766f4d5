"""Find candidate duplicate keys in a corpus in two passes, using a count-min sketch.

A fixed-size sketch saturates on a large corpus, and one that grows with the corpus can't be broadcast. The sketch
is therefore split into bounded-size shards, with all of a key's counters in the same shard:

1. The texts are partitioned into blocks. Each block builds a sparse sketch of its keys, four bytes per distinct key.
2. The block sketches are shuffled by shard and merged. A hot key contributes at most one entry per block.
3. Each block receives its part of the merged sketch: its keys whose minimum counter is at least two.
4. The second pass rescans each block, cogrouped with those keys.

Counters never underestimate, so there are no false negatives. About one unique key in a thousand is a false positive.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import (
    HashSet,
    Lists,
    odd_multipliers,
    counts_to_parent_indices,
    find_runs,
)
from tieout.llm.tasks import CHUNK_BYTES, to_record_batch, split_batches, prepare_tasks
from tieout.llm.tokens import to_binary_column, to_byte_lists

type KeyTest = Callable[[np.ndarray], np.ndarray]

BLOCK_BYTES = 4 * 2**20
KEYS_PER_SHARD = 2**20
SKETCH_DEPTH = 4
COUNTERS_PER_KEY = 4

_KEYS_PER_MESSAGE = 8
_MAX_GROWTH_FACTOR = 16

# A sparse sketch entry packs a key's fingerprint within its shard, followed by a "seen more than once" bit.
_CODE_BITS = 31
_SKETCH_SCHEMA = "shard long, block long, entries binary"


def scan_for_repeats(
    texts_df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    second_pass: Callable[[pa.RecordBatch, KeyTest], Sequence],
    schema: str,
    keys_per_byte: float = 0,
    keys_per_row: float = 0,
) -> DataFrame:
    """Count the 64-bit keys of all texts, then apply ``second_pass`` to the texts and return its output.

    ``texts_df`` must have an id as its first column and a ``text`` column. ``second_pass`` receives a batch and a
    predicate that flags the batch's possibly repeated keys. The expected key count is used only for sizing.
    """
    spark = texts_df.sparkSession
    output_schema = prepare_tasks(spark, schema)
    sketch_schema = prepare_tasks(spark, _SKETCH_SCHEMA)
    num_rows, text_bytes = texts_df.agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    ).first()
    num_tasks = min(
        4 * spark.sparkContext.defaultParallelism, text_bytes // CHUNK_BYTES + 1
    )
    num_blocks, num_shards = (
        max(count, num_tasks)
        for count in compute_grid_size(
            text_bytes, text_bytes * keys_per_byte + num_rows * keys_per_row
        )
    )

    def sketch_block(block: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [extract_keys(batch) for batch in split_batches(block.to_batches())]
        )
        shard_ids, entries = _build_sparse_sketch(_compute_addresses(keys, num_shards))
        columns = [
            shard_ids,
            np.full(len(shard_ids), block["block"][0].as_py()),
            to_binary_column(entries),
        ]
        return pa.table(to_record_batch(columns, sketch_schema))

    def merge_shard(shard: pa.Table) -> pa.Table:
        repeats = to_binary_column(filter_repeated_entries(_decode_entries(shard)))
        return pa.table(
            to_record_batch(
                [shard["shard"].to_numpy(), shard["block"].to_numpy(), repeats],
                sketch_schema,
            )
        )

    def rescan_block(block: pa.Table, repeats: pa.Table) -> pa.Table:
        entries = _decode_entries(repeats)
        shard_ids = np.repeat(
            repeats["shard"].to_numpy().astype(np.uint64), entries.counts
        )
        repeated_addresses = HashSet(shard_ids << _CODE_BITS | entries.values >> 1)
        results = (
            second_pass(
                batch,
                lambda keys: repeated_addresses.holds(
                    _compute_addresses(keys, num_shards)
                ),
            )
            for batch in split_batches(block.to_batches())
        )
        return pa.Table.from_batches(
            [to_record_batch(columns, output_schema) for columns in results],
            output_schema,
        )

    by_block = texts_df.withColumn(
        "block", F.pmod(F.xxhash64(texts_df.columns[0]), F.lit(num_blocks))
    ).groupBy("block")
    merged_df = (
        by_block.applyInArrow(sketch_block, _SKETCH_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_shard, _SKETCH_SCHEMA)
    )
    return by_block.cogroup(
        merged_df.filter(F.length("entries") > 0).groupBy("block")
    ).applyInArrow(rescan_block, schema)


def compute_grid_size(text_bytes: int, num_keys: float) -> tuple[int, int]:
    """Return the number of blocks and the number of shards.

    Every block writes to every shard, so at terabyte scale both grow in size, up to a limit, as well as in number.
    This keeps several keys in each shuffle record and limits a hot key's share of its shard.
    """
    num_blocks = max(text_bytes, 4 * num_keys) / BLOCK_BYTES
    num_shards = num_keys / KEYS_PER_SHARD
    growth_factor = min(
        max(math.sqrt(_KEYS_PER_MESSAGE * num_blocks / KEYS_PER_SHARD), 1),
        _MAX_GROWTH_FACTOR,
    )
    return math.ceil(num_blocks / growth_factor), math.ceil(num_shards / growth_factor)


def filter_repeated_entries(sketches: Lists) -> Lists:
    """Merge one shard's sparse sketches and filter each to the entries with an estimated count of at least two."""
    fingerprints = (sketches.values >> 1).astype(np.uint64)
    counts = 1 + (sketches.values & 1)
    width_bits = (
        COUNTERS_PER_KEY * min(len(fingerprints), _MAX_GROWTH_FACTOR * KEYS_PER_SHARD)
    ).bit_length()
    is_repeated = np.ones(len(fingerprints), bool)
    for multiplier in odd_multipliers(SKETCH_DEPTH):
        counter_indices = (fingerprints * multiplier >> 64 - width_bits).view(np.int64)
        counters = np.zeros(1 << width_bits, np.uint32)
        np.add.at(counters, counter_indices, counts)
        is_repeated &= counters.take(counter_indices) >= 2
    filtered_counts = np.bincount(
        counts_to_parent_indices(sketches.counts)[is_repeated],
        minlength=len(sketches.counts),
    )
    return Lists(sketches.values[is_repeated], filtered_counts)


def _compute_addresses(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Pack each key's shard id (high bits) and fingerprint (low bits) into one integer."""
    return ((keys >> 32) * num_shards >> 32) << _CODE_BITS | keys & (
        1 << _CODE_BITS
    ) - 1


def _build_sparse_sketch(addresses: np.ndarray) -> tuple[np.ndarray, Lists]:
    addresses.sort()
    starts, counts = find_runs(addresses)
    distinct_addresses = addresses[starts]
    shard_ids = distinct_addresses >> _CODE_BITS
    shard_starts, shard_sizes = find_runs(shard_ids)
    return shard_ids[shard_starts], Lists(
        (distinct_addresses << 1).astype(np.uint32) | (counts > 1), shard_sizes
    )


def _decode_entries(sketches: pa.Table) -> Lists:
    entry_bytes = to_byte_lists(sketches["entries"].combine_chunks())
    return Lists(entry_bytes.values.view(np.uint32), entry_bytes.counts // 4)

"""Vectorized tokenization and shingle hashing for Arrow text columns."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    ranges_to_mask,
    counts_to_offsets,
    concat_ranges,
    mix64,
)

# Matches one character of a script that is written without spaces between words.
UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}ーｰ\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordOffsets(NamedTuple):
    """Start and end offsets of each word in ``data``, with the word count of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self) -> Lists:
        return Lists(hash_slices(self.data, self.starts, self.ends), self.counts)


def to_byte_lists(texts: pa.Array) -> Lists:
    """Convert a string or binary column to byte lists. Nulls become empty lists."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Lists(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)
    )


def to_binary_column(lists: Lists) -> pa.Array:
    """Pack the raw bytes of each list into one binary value."""
    offsets = counts_to_offsets(lists.counts) * lists.values.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(lists.values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lists.counts), buffers)


def slices_to_binary_column(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return one binary value per slice of ``data``. The slices may overlap."""
    content = data.tobytes()
    return pa.array(
        [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def to_code_points(texts: pa.Array) -> Lists:
    """Decode a column of valid UTF-8 into lists of Unicode code points."""
    utf32_bytes = to_byte_lists(texts).values.tobytes().decode().encode("utf-32-le")
    return Lists(
        np.frombuffer(utf32_bytes, np.uint32),
        pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64),
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each slice."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        (blocks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_slices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_slices] - 1) // 8
    slice_idx = np.repeat(long_slices, tail_counts)
    block_offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[slice_idx] + block_offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[slice_idx] - block_offsets, 8)]
    )
    np.add.at(
        hashes,
        slice_idx,
        mix64(tail_blocks - block_offsets.astype(np.uint64) * GOLDEN_GAMMA),
    )
    return hashes


def tokenize_by_mask(texts: Lists, word_mask: np.ndarray) -> WordOffsets:
    """Split each text into words, defined as maximal runs of true values in ``word_mask``."""
    offsets = counts_to_offsets(texts.counts)
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return WordOffsets(
        texts.values, starts, ends, np.diff(np.searchsorted(starts, offsets))
    )


def tokenize_on_whitespace(texts: pa.Array) -> WordOffsets:
    """Split on ASCII whitespace without normalizing the tokens."""
    byte_lists = to_byte_lists(texts)
    return tokenize_by_mask(
        byte_lists,
        (byte_lists.values != ord(" ")) & ~in_range(byte_lists.values, "\t", "\r"),
    )


def tokenize_alphanumeric(texts: pa.Array) -> WordOffsets:
    """Extract lowercase alphanumeric tokens, ignoring differences in case, punctuation and whitespace."""
    byte_lists = to_byte_lists(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    data = byte_lists.values
    return tokenize_by_mask(
        byte_lists, in_range(data, "a", "z") | in_range(data, "0", "9") | (data >= 0x80)
    )


def tokenize_multilingual(texts: pa.Array) -> WordOffsets:
    """Like :func:`tokenize_alphanumeric`, but emit one token per character for scripts written without spaces."""
    return tokenize_alphanumeric(
        pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def rolling_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` tokens starting at every position, zero-padding past the end."""
    padded = np.zeros(len(tokens) + width, np.uint64)
    padded[: len(tokens)] = tokens
    hashes = np.ones(len(tokens), np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(tokens)]
    return mix64(hashes)


def window_start_mask(counts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``width`` tokens fits within one text."""
    offsets = counts_to_offsets(counts)
    return ranges_to_mask(
        offsets[:-1], offsets[:-1] + np.maximum(counts - width + 1, 0), offsets[-1]
    )


def hash_windows(tokens: Lists, width: int) -> Lists:
    """Hash every sliding window of ``width`` tokens in each text."""
    hashes = rolling_hashes(tokens.values, width)[
        window_start_mask(tokens.counts, width)
    ]
    return Lists(hashes, np.maximum(tokens.counts - width + 1, 0))


def hash_shingles(tokens: Lists, width: int) -> Lists:
    """Like :func:`hash_windows`, but pad non-empty texts shorter than ``width`` to produce one shingle."""
    pad_counts = np.where(tokens.counts > 0, np.maximum(width - tokens.counts, 0), 0)
    if pad_counts.any():
        ends = np.repeat(counts_to_offsets(tokens.counts)[1:], pad_counts)
        tokens = Lists(
            np.insert(tokens.values, ends, np.iinfo(tokens.values.dtype).max),
            tokens.counts + pad_counts,
        )
    return hash_windows(tokens, width)


def word_shingles(texts: pa.Array, width: int) -> Lists:
    """Return hashed shingles of lowercased, whitespace-delimited words."""
    return hash_shingles(tokenize_on_whitespace(pc.utf8_lower(texts)).hashes(), width)


def character_shingles(texts: pa.Array, width: int) -> Lists:
    """Return hashed character shingles without normalizing the text."""
    return hash_shingles(to_code_points(texts), width)

"""Vectorised word tokenisation of Arrow batches, without allocating a Python object per word.

A word is a run of characters other than ASCII whitespace (space and 0x09 to 0x0D). Null text has no words.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20
# Per-row overhead counted towards the slice size, so slices of empty texts are also bounded.
ROW_BYTES = 512


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `SLICE_BYTES` of `text` plus one full row, to bound per-task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        starts = np.flatnonzero(
            np.diff(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a fixed pseudorandom permutation of the unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


class Words(NamedTuple):
    """The words in a batch of texts, in order of appearance.

    `data` holds the concatenated UTF-8 texts, each terminated by a newline. Word j is `data[starts[j]:ends[j]]`, and
    text i contains words `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spellings(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self.data[self.in_word]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte blocks."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_block(position: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
        return splitmix64(
            splitmix64(uint64_view[position] << excess_bits) + remaining.view(np.uint64)
        )

    hashes = hash_block(starts, sizes)
    long_idx = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_idx] - 1) // 8
    span_idx = np.repeat(long_idx, extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(long_idx), extra_blocks)
    np.add.at(
        hashes,
        span_idx,
        hash_block(starts[span_idx] + block_offsets, sizes[span_idx] - block_offsets),
    )
    return hashes


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a UTF-8 buffer of all texts, each terminated by a newline, and their offsets within it."""
    empty, newline = pa.array(["", "\n"], pa.large_string())
    lines = pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(empty), empty, newline
    )
    offsets = np.frombuffer(lines.buffers()[1], np.int64, len(lines) + 1)
    return np.frombuffer(lines.buffers()[2], np.uint8, offsets[-1]), offsets


def translate(data: np.ndarray, table: Iterable[int]) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(bytes(table)), np.uint8)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, in_word, starts, ends, np.searchsorted(starts, offsets))


def split_words(texts: pa.Array) -> Words:
    return find_words(*texts_to_bytes(texts))

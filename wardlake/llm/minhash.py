"""Word shingle sets and their one-permutation MinHash bands, computed in one pass without a shuffle.

Each shingle is represented by a 64-bit hash of its words. That hash also serves as the permutation: its range is split
into equal bins, and a set's signature is its minimum value in each bin (Li, Owen and Zhang, 2012). Empty bins are
filled by optimal densification (Shrivastava, 2017).
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from wardlake.llm.words import (
    to_list_array,
    matrix_to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    splitmix64,
    split_words,
    slice_text_batches,
)

# Use the longest band on which sets at the similarity threshold still collide with at least this probability.
BAND_AGREEMENT = 0.25
MAX_BAND_ROWS = 32

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_BIN = np.iinfo(np.uint64).max


class Banding(NamedTuple):
    """LSH banding parameters. Two sets share a bucket when all `rows` bins match in any of the `bands`."""

    bands: int
    rows: int


def banding_for(threshold: float, miss_probability: float) -> Banding:
    """Choose a banding whose false negative rate is about `miss_probability` for sets exactly at the threshold."""
    rows = max(
        (
            rows
            for rows in range(1, MAX_BAND_ROWS + 1)
            if threshold**rows >= BAND_AGREEMENT
        ),
        default=1,
    )
    bands = (
        math.ceil(math.log(miss_probability) / math.log1p(-(threshold**rows)))
        if threshold < 1
        else 1
    )
    return Banding(bands, rows)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A text with at least one word but fewer than `width` produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.counts()

    # Zero-pad after each text to stop shingles from crossing into the next one and to fill out those of short texts.
    pad_offsets = np.arange(len(texts)) * (width - 1)
    padded = np.zeros(len(words.starts) + len(texts) * (width - 1), np.uint64)
    padded[np.arange(len(words.starts)) + np.repeat(pad_offsets, word_counts)] = (
        words.hashes()
    )
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        shingles *= _WORD_MULTIPLIER
        shingles += padded[position : position + len(shingles)]
    shingles = splitmix64(shingles)

    sizes = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    return [
        _sorted_unique(shingles[start : start + size])
        for start, size in zip(words.bounds[:-1] + pad_offsets, sizes)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


class OnePermutationHasher:
    """Computes MinHash signatures of length `bins`. Per-bin collision probability equals Jaccard similarity."""

    def __init__(self, bins: int):
        self.bins = bins
        # Each empty bin copies the first non-empty bin in its own random probe sequence, which all sets share.
        probe_keys = splitmix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(
            bins, bins
        )
        np.fill_diagonal(probe_keys, 0)
        self._probed = np.argsort(probe_keys, axis=0)
        self._attempt = np.argsort(self._probed, axis=0).astype(np.int16)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        hashes = np.concatenate(sets)
        bin_ids = (
            (hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)
        ).view(np.int64)
        minima = np.full(len(sets) * self.bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(
            minima,
            sizes_to_segment_ids([len(shingles) for shingles in sets]) * self.bins
            + bin_ids,
            hashes,
        )
        return np.array(
            [self._densified(row) for row in minima.reshape(len(sets), self.bins)]
        )

    def _densified(self, minima: np.ndarray) -> np.ndarray:
        first_hit = self._attempt[minima != _EMPTY_BIN].min(
            axis=0, initial=self.bins - 1
        )
        return minima[self._probed[first_hit, np.arange(self.bins)]]


def band_buckets(signatures: np.ndarray, banding: Banding) -> np.ndarray:
    """Compute one LSH bucket per signature and band by hashing the band's index and values."""
    buckets = np.arange(banding.bands, dtype=np.uint64)
    for band_row in np.split(signatures, banding.rows, axis=1):
        buckets = splitmix64(buckets + band_row)
    return buckets.view(np.int64)


def _set_keys(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
    )


def compute_sketches(texts: DataFrame, width: int, banding: Banding) -> DataFrame:
    """Replace `text` with `n_shingles`, `set_key` (a 128-bit hash of the shingle set) and `buckets` (one per band)."""
    passthrough = texts.drop("text").schema

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = OnePermutationHasher(banding.bands * banding.rows)
        for batch in slice_text_batches(batches):
            sets = shingle_sets(batch["text"], width)
            sketch_cols = {
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set_key": _set_keys(sets),
                "buckets": matrix_to_list_array(
                    band_buckets(hasher.signatures(sets), banding)
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough.names} | sketch_cols
            )

    return texts.mapInArrow(
        sketch_batches,
        f"{passthrough.toDDL()}, n_shingles long, set_key binary, buckets array<long>",
    )


def full_shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """Return `doc_id`, `set_key` and all distinct `shingles` for each row."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = shingle_sets(batch["text"], width)
            shingles = to_list_array(
                np.concatenate(sets).view(np.int64),
                sizes_to_offsets([len(s) for s in sets]),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "set_key": _set_keys(sets),
                    "shingles": shingles,
                }
            )

    schema = "doc_id long, set_key binary, shingles array<long>"
    return documents.select("doc_id", "text").mapInArrow(shingle_batches, schema)

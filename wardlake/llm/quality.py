"""Document quality classification using attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the document level. Every passage is encoded, and the network
learns which ones to attend to, so a low-quality section need not be averaged out in a long text. The model is trained
on a bounded sample; scoring reads every word of every document and requires no shuffle.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from wardlake.llm.attention import AttentionNetwork, Bags, fit_network
from wardlake.llm.corpus import repartition_if_small, select_texts
from wardlake.llm.labels import labelled_sample
from wardlake.llm.words import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    splitmix64,
    split_words,
    slice_text_batches,
    translate,
)

PASSAGE_WORDS = 32
KEEP_THRESHOLD = 0.3

# Byte classes whose fractions are passage features. The first match applies, so the last covers all other symbols.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"'\"()-",
    bytes(range(128)),
)
WORD_LENGTH_LIMITS = (3, 5, 12, 24)
NUM_FEATURES = len(BYTE_CLASSES) + (len(WORD_LENGTH_LIMITS) + 1) + 5

_BYTE_CLASS_LOOKUP = bytes(
    next(class_id for class_id, members in enumerate(BYTE_CLASSES) if byte in members)
    for byte in range(256)
)


def _compute_class_fractions(
    class_ids: np.ndarray, num_classes: int, sizes: np.ndarray
) -> np.ndarray:
    """Return the fraction of each class within consecutive segments of the given sizes."""
    flat_index = np.repeat(np.arange(len(sizes)) * num_classes, sizes) + class_ids
    return (
        np.bincount(flat_index, minlength=len(sizes) * num_classes).reshape(
            -1, num_classes
        )
        / sizes[:, None]
    )


def _count_repeated_hashes(
    hashes: np.ndarray,
    scope_ids: np.ndarray,
    passage_ids: np.ndarray,
    num_passages: int,
) -> np.ndarray:
    """Count the hashes in each passage that occurred earlier in the same scope."""
    bits = np.uint64(num_passages.bit_length())
    keys = np.sort(
        splitmix64(hashes + scope_ids.view(np.uint64)) << bits
        | passage_ids.view(np.uint64)
    )
    duplicates = keys[1:][keys[1:] >> bits == keys[:-1] >> bits]
    return np.bincount(
        (duplicates - (duplicates >> bits << bits)).view(np.int64),
        minlength=num_passages,
    )


def encode_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages of at most `passage_words` words and extract their features.

    Returns the feature matrix and the passage count per text. The features are language-independent: byte class and
    word length fractions, two size measures and three repetition measures.
    """
    words = split_words(texts)
    word_counts = words.counts()
    passage_counts = -(-word_counts // passage_words)
    num_passages = int(passage_counts.sum())
    if not num_passages:
        return np.zeros((0, NUM_FEATURES), np.float32), passage_counts

    text_ids = sizes_to_segment_ids(passage_counts)
    first_word = (
        words.bounds[text_ids]
        + concat_ranges(np.zeros_like(passage_counts), passage_counts)
        * word_counts[text_ids]
        // passage_counts[text_ids]
    )
    sizes = np.diff(first_word, append=len(words.starts))
    passage_ids = sizes_to_segment_ids(sizes)

    # A passage ends with the whitespace byte after its last word, so whitespace from adjacent texts is never counted.
    first_byte = words.starts[first_word]
    end_byte = words.ends[first_word + sizes - 1] + 1
    run_lengths = np.diff(
        np.column_stack([first_byte, end_byte]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    content = words.data[np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)]

    lengths = words.ends - words.starts
    hashes = words.hashes()
    word_text_ids = text_ids[passage_ids]
    previous_hashes = np.where(
        np.diff(word_text_ids, prepend=-1) == 0, np.roll(hashes, 1), 0
    )
    length_bins = sum((lengths > limit).view(np.uint8) for limit in WORD_LENGTH_LIMITS)
    features = [
        _compute_class_fractions(
            translate(content, _BYTE_CLASS_LOOKUP),
            len(BYTE_CLASSES),
            end_byte - first_byte,
        ),
        _compute_class_fractions(length_bins, len(WORD_LENGTH_LIMITS) + 1, sizes),
        sizes / passage_words,
        np.log((end_byte - first_byte) / sizes),
        np.bincount(passage_ids[hashes == previous_hashes], minlength=num_passages)
        / sizes,
        _count_repeated_hashes(hashes, passage_ids, passage_ids, num_passages) / sizes,
        _count_repeated_hashes(
            hashes + splitmix64(previous_hashes),
            word_text_ids,
            passage_ids,
            num_passages,
        )
        / sizes,
    ]
    return np.column_stack(features).astype(np.float32), passage_counts


class QualityModel(NamedTuple):
    network: AttentionNetwork
    passage_words: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        features, passage_counts = encode_passages(texts, self.passage_words)
        scores = np.zeros(len(texts))
        scores[passage_counts > 0] = self.network.apply(
            Bags(features, passage_counts[passage_counts > 0])
        ).score
        # Round because the low-order bits of a matrix product depend on which rows are batched together.
        return scores.round(9)

    def score(self, text_col: str) -> Column:
        """Return a column expression that scores `text_col`. See `score_quality` for details."""

        def score_batch(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [np.zeros(0), *(self.scores(batch["text"]) for batch in batches)]
                )
            )

        return arrow_udf(score_batch, "double")(text_col)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 64 << 20,
    passage_words: int = PASSAGE_WORDS,
) -> QualityModel:
    """Train a quality classifier on `text` using `labels` (`doc_id`, `label`: 1 for good, 0 for bad).

    The training sample contains only whole documents and is limited by `max_documents` and `max_bytes` of text.
    Executors encode the passages, and the driver fits the network's roughly one thousand weights. Null labels and texts
    without words are ignored, and duplicates count once per label. With no labels, every text with words scores 0.5.
    """
    sample = labelled_sample(documents, labels, max_documents).filter(
        octet_length("text") <= max_bytes
    )
    sample_keys, sizes = (
        np.array(
            sorted(sample.select("draw", octet_length("text")).collect()), np.int64
        )
        .reshape(-1, 2)
        .T
    )
    max_sample_key = int(
        sample_keys[sizes.cumsum() <= max_bytes].max(initial=np.iinfo(np.int64).min)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            features, passage_counts = encode_passages(batch["text"], passage_words)
            flat_features = to_list_array(
                features.ravel(), sizes_to_offsets(passage_counts) * NUM_FEATURES
            )
            yield batch.select(["draw", "label"]).append_column(
                "features", flat_features
            ).filter(passage_counts > 0)

    training_set = repartition_if_small(sample.filter(col("draw") <= max_sample_key))
    examples = (
        training_set.mapInArrow(
            encode_batches, "draw long, label int, features array<float>"
        )
        .toArrow()
        .sort_by("draw")
    )
    features = examples["features"].combine_chunks()
    bags = Bags(
        features.flatten().to_numpy().reshape(-1, NUM_FEATURES),
        features.value_lengths().to_numpy() // NUM_FEATURES,
    )
    return QualityModel(fit_network(bags, examples["label"].to_numpy()), passage_words)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`: the probability that it is high quality, based only on its text.

    Null, empty or blank texts score 0. Texts are never truncated, and identical texts get the same score. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input produces an empty result.
    """
    return repartition_if_small(select_texts(documents)).select(
        "doc_id", model.score("text").alias("score")
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Keep rows whose `score_quality` score is at least `threshold`, preserving all columns."""
    return documents.filter(model.score("text") >= threshold)

"""Dense features for toxicity classification, based on a lexicon learned from labelled documents."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from wardlake.llm.words import (
    Words,
    find_words,
    hash_spans,
    sizes_to_segment_ids,
    texts_to_bytes,
    slice_text_batches,
    translate,
)
from wardlake.session import create_small_dataframe

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú tus usted ustedes vosotros
""".split()
# Leetspeak digits and symbols, and the letters they map to.
DISGUISES, DISGUISED = b"013457@$!", b"oieastasi"

NEARBY_WORDS = 5
STEM_BYTES = 6
# Minimum toxic count for a lexicon term, and the pseudocount given to seed terms, which labels can still outweigh.
MIN_SUPPORT, LISTED_SUPPORT = 3, 20
# Z-score for term weights. A weight is the lower confidence bound on the toxic rate of documents containing the term.
CONFIDENCE = 2.0
WEAK_WEIGHT, STRONG_WEIGHT = 0.4, 0.65

FEATURE_NAMES = (
    "strongest_term",
    "second_strongest_term",
    "strong_terms",
    "strong_density",
    "weighted_density",
    "second_person_density",
    "second_person_proximity",
    "terms_near_second_person",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_terms",
)


def _is_one_of(data: np.ndarray, charset: bytes) -> np.ndarray:
    return translate(data, (byte in charset for byte in range(256))).view(bool)


def extract_normalized_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return lowercase words with leetspeak decoded, and a mask of those obfuscated by leetspeak or asterisks."""
    lowered = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM]+", " ")
    )
    data, offsets = texts_to_bytes(lowered)
    letters = translate(
        data,
        (byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)),
    )

    # Punctuation counts as obfuscation between letters, other symbols before a letter, and digits next to a letter.
    # Consecutive candidates are checked against the neighbours of the whole run.
    candidates = np.flatnonzero(_is_one_of(data, DISGUISES + b"*"))
    is_run_start = np.diff(candidates, prepend=-2) > 1
    is_run_end = np.diff(candidates, append=len(data) + 1) > 1
    run_ids = np.cumsum(is_run_start) - 1
    after_letter = (letters[candidates[is_run_start] - 1] != 0x20)[run_ids]
    before_letter = (letters[candidates[is_run_end] + 1] != 0x20)[run_ids]
    is_digit = _is_one_of(data[candidates], string.digits.encode())
    is_punctuation = _is_one_of(data[candidates], b"!*")
    obfuscated_idx = candidates[
        np.where(
            is_punctuation,
            after_letter & before_letter,
            before_letter | (is_digit & after_letter),
        )
    ]
    letters[obfuscated_idx] = translate(
        data[obfuscated_idx], bytes.maketrans(DISGUISES, DISGUISED)
    )

    words = find_words(letters, offsets)
    is_obfuscated = np.zeros(len(words.starts), bool)
    is_obfuscated[np.searchsorted(words.ends, obfuscated_idx, "right")] = True
    return words, is_obfuscated


def _hash_stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and prefix hashes of words of at least `STEM_BYTES` bytes, to match inflected forms."""
    long_idx = np.flatnonzero(words.ends - words.starts >= STEM_BYTES)
    return long_idx, ~hash_spans(
        words.data, words.starts[long_idx], np.full(len(long_idx), STEM_BYTES)
    )


def _hash_terms(terms: Iterable[str]) -> np.ndarray:
    return np.unique(extract_normalized_words(pa.array([" ".join(terms)]))[0].hashes())


class Lexicon(NamedTuple):
    """Hashed words and stems with their toxic and non-toxic document frequencies."""

    terms: np.ndarray
    toxic: np.ndarray
    harmless: np.ndarray

    def weights(self, hashes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each hash's weight, excluding its own document (leave-one-out) where `labels` is 0 or 1."""
        term_idx = pc.index_in(hashes, pa.array(self.terms)).fill_null(-1).to_numpy()
        matched = np.flatnonzero(term_idx >= 0)
        toxic = self.toxic[term_idx[matched]] - (labels[matched] == 1)
        harmless = np.maximum(
            self.harmless[term_idx[matched]] - (labels[matched] == 0), 0
        )
        # Lower bound of the Wilson score interval.
        margin = CONFIDENCE * np.sqrt(
            toxic * harmless / (toxic + harmless) + CONFIDENCE**2 / 4
        )
        weights = np.zeros(len(hashes))
        weights[matched] = (toxic + CONFIDENCE**2 / 2 - margin) / (
            toxic + harmless + CONFIDENCE**2
        )
        return weights


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count `documents` per `term` and `context`: a preceding word's hash in toxic documents, otherwise null."""
    for batch in slice_text_batches(batches):
        words, _ = extract_normalized_words(batch["text"])
        hashes = words.hashes()
        doc_idx = sizes_to_segment_ids(words.counts())
        is_toxic = batch["label"].to_numpy()[doc_idx] == 1
        prev_hashes = np.where(np.diff(doc_idx, prepend=-1) == 0, np.roll(hashes, 1), 0)
        long_idx, stems = _hash_stems(words)
        word_idx = np.concatenate([np.arange(len(hashes)), long_idx])
        occurrences = {
            "document": doc_idx[word_idx],
            "term": np.concatenate([hashes, stems]).view(np.int64),
            "context": pa.array(
                prev_hashes[word_idx].view(np.int64), mask=~is_toxic[word_idx]
            ),
        }
        deduped = (
            pa.table(occurrences)
            .group_by(["document", "term"], use_threads=False)
            .aggregate([("context", "min")])
        )
        counts = deduped.group_by(["term", "context_min"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns(
            {"context_min": "context", "count_all": "documents"}
        ).to_batches()


def learn_lexicon(
    sample: DataFrame, seed_terms: Iterable[str], max_terms: int
) -> Lexicon:
    """Build a lexicon from `seed_terms` and the words and stems found mostly in a labelled sample's toxic rows.

    Toxic occurrences with the same preceding word count once. Otherwise, every rare word on a heavily duplicated toxic
    page would look toxic.
    """
    frequencies = sample.select("text", "label").mapInArrow(
        _count_document_frequencies, "term long, context long, documents long"
    )
    contexts = frequencies.groupBy("term", "context").agg(
        F.sum("documents").alias("documents")
    )
    is_toxic = col("context").isNotNull()
    observed = contexts.select(
        "term", is_toxic.cast("long"), when(is_toxic, 0).otherwise(col("documents"))
    )
    priors = [
        (term, LISTED_SUPPORT, 0)
        for term in _hash_terms(seed_terms).view(np.int64).tolist()
    ]
    counts = create_small_dataframe(
        sample.sparkSession, priors, "term long, toxic long, harmless long"
    ).union(observed)
    totals = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")
    )
    candidates = totals.filter(col("toxic") >= greatest("harmless", lit(MIN_SUPPORT)))
    top_terms = candidates.orderBy(expr("(harmless + 1) / toxic"), "term").take(
        max_terms
    )
    terms, toxic, harmless = np.array(top_terms, np.int64).reshape(-1, 3).T.copy()
    return Lexicon(terms.view(np.uint64), toxic, harmless)


def _distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, doc_idx: np.ndarray
) -> np.ndarray:
    """Return each position's distance in words to the nearest target in the same document, or infinity if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    next_idx = np.searchsorted(targets, positions)
    neighbours = targets[np.stack([next_idx - 1, next_idx]).clip(0, len(targets) - 1)]
    return np.where(
        doc_idx[neighbours] == doc_idx[positions],
        np.abs(neighbours - positions),
        np.inf,
    ).min(axis=0)


def extract_toxicity_features(
    texts: pa.Array, lexicon: Lexicon, labels: np.ndarray | None = None
) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURE_NAMES` order.

    Pass `labels` for the texts the lexicon was trained on. Their term weights are then computed leave-one-out to avoid
    target leakage, so their features resemble those of unseen texts.
    """
    words, is_obfuscated = extract_normalized_words(texts)
    hashes = words.hashes()
    doc_idx = sizes_to_segment_ids(words.counts())
    word_labels = (np.full(len(texts), -1, np.int8) if labels is None else labels)[
        doc_idx
    ]
    weights = lexicon.weights(hashes, word_labels)
    long_idx, stems = _hash_stems(words)
    weights[long_idx] = np.maximum(
        weights[long_idx], lexicon.weights(stems, word_labels[long_idx])
    )

    hits = np.flatnonzero(weights >= WEAK_WEIGHT)
    hits = hits[np.lexsort((-weights[hits], doc_idx[hits]))]
    hit_weights = weights[hits]
    ranks = np.arange(len(hits)) - np.searchsorted(doc_idx[hits], doc_idx[hits])
    pronoun_idx = np.flatnonzero(
        pc.is_in(hashes, pa.array(_hash_terms(SECOND_PERSON_PRONOUNS))).to_numpy(
            zero_copy_only=False
        )
    )
    distance = _distance_to_nearest(hits, pronoun_idx, doc_idx)
    data, offsets = texts_to_bytes(texts)
    n_words = np.maximum(words.counts(), 1)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx[hits], values, len(texts))

    def word_rate(selector: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx[selector], minlength=len(texts)) / n_words

    def byte_rate(charset: str) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(_is_one_of(data, charset.encode())), offsets)
        ) / np.diff(offsets)

    features = {
        "strongest_term": sum_by_document(hit_weights * (ranks == 0)),
        "second_strongest_term": sum_by_document(hit_weights * (ranks == 1)),
        "strong_terms": sum_by_document(hit_weights >= STRONG_WEIGHT),
        "strong_density": sum_by_document(hit_weights >= STRONG_WEIGHT) / n_words,
        "weighted_density": sum_by_document(hit_weights**2) / n_words,
        "second_person_density": word_rate(pronoun_idx),
        "second_person_proximity": sum_by_document(
            hit_weights / np.maximum(distance, 1)
        ),
        "terms_near_second_person": sum_by_document(distance <= NEARBY_WORDS),
        "capital_rate": byte_rate(string.ascii_uppercase),
        "exclamation_rate": byte_rate("!?"),
        "punctuation_rate": byte_rate(string.punctuation),
        "obfuscation_rate": word_rate(is_obfuscated),
        "obfuscated_terms": sum_by_document(is_obfuscated[hits]),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES]).astype(
        np.float64
    )

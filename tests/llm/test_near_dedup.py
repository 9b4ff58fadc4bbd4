from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import TextGenerator, corpus
from tests.support import rows
from wardlake.llm import minhash, near_dedup


def shingles(text: str) -> set:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_near_duplicates(texts: list[str], threshold_pct: int) -> list[tuple]:
    sets, component_ids = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if root_id == high else root_id for root_id in component_ids
            ]
    return [
        (doc_id, len(sets[doc_id]), root_id, doc_id == root_id)
        for doc_id, root_id in enumerate(component_ids)
    ]


@pytest.mark.parametrize("size", [20, 300, 4000])
def test_minhash_estimates_jaccard_similarity_of_sparse_and_dense_sets(size):
    rng = np.random.default_rng(0)
    banding = minhash.banding_for(0.85, 1e-5)
    hasher = minhash.OnePermutationHasher(banding.bands * banding.rows)
    full_sets = list(rng.integers(0, 2**64, (400, size), np.uint64))
    left, right = (
        hasher.signatures([hashes[:end] for hashes in full_sets])
        for end in (size, size * 85 // 100)
    )
    assert (left == right).mean() == pytest.approx(0.85, abs=0.01)
    assert all(
        np.isin(signature, hashes).all() for signature, hashes in zip(left, full_sets)
    )
    assert (
        (minhash.band_buckets(left, banding) == minhash.band_buckets(right, banding))
        .any(axis=1)
        .all()
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_exact_search_finds_pairs_missed_by_bucket_representatives(spark, monkeypatch):
    # With one row per band, LSH buckets are so large that few members are similar to the bucket's representative.
    monkeypatch.setattr(
        near_dedup, "banding_for", lambda *_: minhash.Banding(bands=8, rows=1)
    )
    monkeypatch.setattr(near_dedup, "FIRST_STARS", 8)
    generator = TextGenerator()
    original = generator.words(150)
    boilerplate = generator.words(80)
    edit_chain = [generator.words(120)]
    for _ in range(12):
        edit_chain.append(generator.edited(edit_chain[-1], 1))
    base_docs = [generator.edited(original, 4) for _ in range(15)]
    variants = [
        generator.edited(base_doc, num_edits)
        for base_doc in base_docs
        for num_edits in (1, 1, 2)
    ]
    boilerplate_docs = [
        boilerplate + generator.words(generator.random.randrange(30)) for _ in range(60)
    ]
    texts = [
        " ".join(words)
        for words in [*edit_chain, *variants, *boilerplate_docs, *[edit_chain[3]] * 50]
    ]
    generator.random.shuffle(texts)
    result_df = near_dedup.find_near_duplicates(
        corpus(spark, enumerate(texts)), threshold=0.85
    )
    assert rows(result_df.drop("row_key", "n_rows")) == brute_force_near_duplicates(
        texts, 85
    )


def test_handles_nulls_duplicate_rows_extreme_lengths_and_threshold_boundary(spark):
    def make_numeric_text(start: int, count: int) -> str:
        return " ".join(map(str, range(start, start + count)))

    records = [
        (1, None),
        (2, " "),
        (3, "Two Words"),
        (3, "Two Words"),
        (4, "two\twords\n"),
        (None, "two words"),
    ]
    records += [
        (5, "É"),
        (6, "é"),
        (7, make_numeric_text(0, 24)),
        (8, make_numeric_text(0, 21)),
        (9, make_numeric_text(4, 20)),
        (4, "other text"),
    ]
    records += [
        (10, make_numeric_text(100, 60_000)),
        (11, make_numeric_text(100, 59_000)),
        (12, make_numeric_text(100, 40_000)),
    ]
    result_df = near_dedup.find_near_duplicates(corpus(spark, records), threshold=0.85)
    assert rows(result_df.drop("row_key")) == [
        (1, 0, 1, True, 1),
        (2, 0, 2, True, 1),
        (3, 1, 3, True, 2),
        (4, 1, 3, False, 1),
        (4, 1, 3, False, 1),
        (5, 1, 5, True, 1),
        (6, 1, 6, True, 1),
        (7, 20, 7, True, 1),
        (8, 17, 7, False, 1),
        (9, 16, 9, True, 1),
        (10, 59_996, 10, True, 1),
        (11, 58_996, 10, False, 1),
        (12, 39_996, 12, True, 1),
        (None, 1, None, True, 1),
    ]


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert near_dedup.find_near_duplicates(corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        near_dedup.find_near_duplicates(corpus(spark, []), threshold=0)

import hashlib
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from tests.llm.support import corpus
from tests.support import assert_same_rows, rows
from wardlake.llm import exact_dedup


def brute_force_exact_duplicates(records) -> list[tuple]:
    groups = defaultdict(list)
    counts = Counter((doc_id, text or "") for doc_id, text in records)
    for doc_id, text in counts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((doc_id, text))
    expected = []
    for normalized_text, docs in groups.items():
        canonical = min(docs, key=lambda doc: (-len(doc[1]), doc[0] is None, doc[0]))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        expected += [
            (doc[0], canonical[0], len(docs), doc == canonical, digest, counts[doc])
            for doc in docs
        ]
    return expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_brute_force_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SORT_BINS", 1)
    monkeypatch.setattr(exact_dedup, "COMMON_VALUES", 2)
    monkeypatch.setattr(exact_dedup, "SAMPLE_FRACTION", 0.5)
    all_texts = [
        "".join(chars) for length in range(6) for chars in product("aé ", repeat=length)
    ]
    records = list(enumerate(all_texts))
    result_df = exact_dedup.exact_duplicates(corpus(spark, records), block_bytes=2)
    assert_same_rows(
        result_df.drop("row_key").collect(), brute_force_exact_duplicates(records)
    )


def test_handles_nulls_duplicate_rows_ties_and_long_texts(spark):
    long_text = "word " * 100_000
    records = [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "\xa0"),
        (5, "a b"),
        (5, "a b"),
        (6, "ab "),
        (6, "A B"),
    ]
    records += [
        (None, "a\nb"),
        (None, "c"),
        (7, long_text + "x"),
        (8, long_text + "y"),
        (9, f" {long_text}y"),
    ]
    result_df = exact_dedup.exact_duplicates(
        corpus(spark, records), block_bytes=150_000
    )
    assert_same_rows(
        result_df.drop("row_key").collect(), brute_force_exact_duplicates(records)
    )
    assert rows(result_df.filter("kept"), "doc_id") == [
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
        (9,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.exact_duplicates(corpus(spark, [])).isEmpty()

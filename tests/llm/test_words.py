import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wardlake.llm import words

TEXTS = st.lists(
    st.none() | st.text("ab\x00 \t\n\x0b\x0c\r\x1c\xa0é😀", max_size=60),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode()) for text in texts
    ]
    actual = words.split_words(pa.array(["skipped", *texts]).slice(1))
    tokens = actual.spellings().to_pylist()
    assert tokens == sum(expected, []) and actual.counts().tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(zip(tokens, actual.hashes())))
        == len(set(tokens))
        == len(set(actual.hashes()))
    )


def test_batch_slicing_preserves_rows_and_order():
    texts = [
        "x" * size for size in (0, 3 * words.SLICE_BYTES, 5, words.SLICE_BYTES // 2)
    ] + [None] * 5000
    slices = list(
        words.slice_text_batches(
            [
                pa.record_batch({"text": texts}),
                pa.record_batch({"text": texts}).slice(0, 0),
            ]
        )
    )
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert len(slices[0]) == 2 and all(
        0 < len(batch) <= words.SLICE_BYTES // words.ROW_BYTES for batch in slices
    )

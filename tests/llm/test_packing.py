import os
import random
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import TextGenerator, corpus, table
from wardlake.llm import packing, tokenizing
from wardlake.llm.queries import get_default_tokenizer_path


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_split_points_minimize_total_cost():
    rng, window = random.Random(0), 10
    for _ in range(200):
        positions = np.cumsum(
            [0, *rng.choices(range(1, window + 1), k=rng.randint(1, 9))]
        ).tolist()
        penalties = {position: rng.choice([0, 3, 14]) for position in positions}

        def compute_cost(splits) -> float:
            return sum(
                window - (b - a) + penalties[b] if b - a <= window else np.inf
                for a, b in pairwise(splits)
            )

        inner = positions[1:-1]
        candidates = [
            [0, *splits, positions[-1]]
            for count in range(len(inner) + 1)
            for splits in combinations(inner, count)
        ]
        actual = packing.choose_cuts(positions, list(penalties.values()), window)
        assert actual in candidates and compute_cost(actual) == min(
            map(compute_cost, candidates)
        )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(file, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    rng = random.Random(0)
    encoder = tokenizing.Encoder(tokenizer, {})
    fragments = [
        *" \t\n\x0b\x1c\x85\xa0.,'sJ1İΣ😀\x00́̌",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "Word",
        "ing",
        "Éß×",
        "!#",
    ]
    for _ in range(60):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30)))
            for _ in range(rng.randrange(20))
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ] + [[]]
        tokens = encoder.encode(pa.array([*texts, None], pa.string()))
        assert tokens.ids.tolist() == sum(
            expected, []
        ) and tokens.counts.tolist() == list(map(len, expected))
    assert np.flatnonzero(encoder.encode(pa.array(["a b. c\nd"])).ends_sentence)[
        :2
    ].tolist() == [2, 3]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_packs_every_token_once_in_order_with_little_padding(spark):
    generator = TextGenerator()
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    records = [
        (doc_id * 7 - 100, generator.prose(generator.random.randrange(40)))
        for doc_id in range(300)
    ]
    records += [
        (5000, None),
        (5001, " "),
        (5002, "one endless sentence " * 3000),
        *[(5003, generator.prose(30))] * 150,
    ]
    records += [(None, "no id")]
    docs = corpus(spark, generator.random.sample(records, len(records)))
    packed_df = packing.pack_documents(
        docs, get_default_tokenizer_path(), shard_bytes=100_000
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in records
    ]
    expected = [
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    ]
    actual = [
        (c.doc_id, c.doc_tokens, *token)
        for c in chunks
        for token in enumerate(unpack_token_ids(c.ids), c.start)
    ]
    assert actual == expected

    sequences = [
        list(sequence)
        for _, sequence in groupby(chunks, lambda chunk: chunk.sequence_id)
    ]
    for sequence in sequences:
        end_offsets = np.cumsum([chunk.length for chunk in sequence])
        assert [chunk.offset for chunk in sequence] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 2048
    assert len(expected) > 0.95 * 2048 * len(sequences)
    split_chunks = [
        c for c in chunks if c.start + c.length < c.doc_tokens and c.doc_id != 5002
    ]
    assert (
        np.mean(
            [
                tokenizer.id_to_token(unpack_token_ids(chunk.ids)[-1]) == ".</w>"
                for chunk in split_chunks
            ]
        )
        > 0.95
    )
    assert (
        len(
            {
                c.sequence_id // packing.SEQUENCES_PER_SHARD
                for c in chunks
                if c.doc_id == 5003
            }
        )
        > 1
    )


def test_prefers_document_boundary_over_less_padding(spark):
    docs = corpus(spark, [(1, "a b. c"), (2, "d. e f")])
    packed_df = packing.pack_documents(
        docs, get_default_tokenizer_path(), packing.PackingConfig(window=8)
    )
    sequences = sorted(
        packing.assemble_sequences(packed_df, window=8, padding_id=9).collect()
    )
    assert [
        (unpack_token_ids(row.ids)[4:], row.n_tokens, row.offsets) for row in sequences
    ] == [([1, 9, 9, 9], 5, [0])] * 2


def test_packs_in_mix_position_order_to_separate_repeated_documents(spark):
    generator = TextGenerator()
    texts = [generator.prose(5) for _ in range(30)]
    sampled_ids = [
        doc_id for _ in range(2) for doc_id in generator.random.sample(range(30), 30)
    ]
    records = [
        (doc_id, texts[doc_id], index / len(sampled_ids))
        for index, doc_id in enumerate(sampled_ids)
    ]
    records += [(0, "no position", None), (1, "not a number", float("nan"))]
    mixed_df = table(
        spark, records[::-1], "doc_id long, text string, mix_position double"
    )
    packed_df = packing.pack_documents(
        mixed_df, get_default_tokenizer_path(), shard_bytes=4000, order="mix_position"
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    assert [chunk.doc_id for chunk in chunks if chunk.start == 0] == [
        *sampled_ids,
        0,
        1,
    ]
    assert chunks[-1].sequence_id > packing.SEQUENCES_PER_SHARD


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_documents(
        corpus(spark, []), get_default_tokenizer_path()
    ).isEmpty()

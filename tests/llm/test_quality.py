"""Tests for the quality classifier. Low-quality examples are generated by injecting noise into synthetic text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import TextGenerator, corpus, table
from tests.support import rows, values
from wardlake.llm import attention, labels, quality

LABELS = "doc_id long, label int"


def make_noisy_text(generator: TextGenerator, num_sentences: int) -> str:
    noise = generator.random.choice(
        [" $$$ ".join(generator.words(40)), f"{generator.word()} " * 80]
    )
    insert_at = generator.random.randrange(num_sentences)
    return f"{generator.prose(insert_at)} {noise} {generator.prose(num_sentences - insert_at)}"


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator()
    lengths = [generator.random.randint(1, 80) for _ in range(400)]
    texts = [
        generator.prose(length) if doc_id % 2 else make_noisy_text(generator, length)
        for doc_id, length in enumerate(lengths)
    ]
    label_records = [(doc_id, doc_id % 2) for doc_id in range(402)] + [
        (1, None),
        (None, 1),
        (3, 1),
    ]
    return quality.train_quality_model(
        corpus(spark, enumerate([*texts, None])), table(spark, label_records, LABELS)
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape) / 3
        for name, w in attention.initial_weights(4, rng).items()
    }
    bags = attention.Bags(rng.normal(size=(9, 4)), np.array([1, 5, 3]))
    targets = np.array([1, 0, 1])

    def compute_loss(name, delta):
        score = attention.forward(weights | {name: weights[name] + delta}, bags).score
        return -np.log(np.where(targets, score, 1 - score)).mean()

    for name, gradient in attention.gradients(weights, bags, targets).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_attention_detects_single_noisy_span_in_unseen_long_documents(model):
    generator = TextGenerator(seed=1)
    clean = [generator.prose(120) for _ in range(100)]
    noisy = [make_noisy_text(generator, 120) for _ in range(100)]
    assert (model.scores(pa.array(clean)) > 0.5).mean() >= 0.97 and (
        model.scores(pa.array(noisy)) < 0.3
    ).mean() >= 0.97
    features, bag_sizes = quality.encode_passages(
        pa.array([clean[0] + " same" * 64]), model.passage_words
    )
    assert (
        model.network.apply(attention.Bags(features, bag_sizes)).attention[-3:].sum()
        > 0.5
    )


def test_documents_are_scored_independently_on_full_text(spark, model):
    generator = TextGenerator(seed=2)
    short_text = generator.prose(8)
    long_text = generator.prose(5000)
    records = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, short_text),
        (4, short_text),
        (None, f"\n\n {short_text}"),
        (5, long_text),
    ]
    scores = rows(
        quality.score_quality(
            corpus(spark, [*records, (6, long_text + " $$$ x" * 3000)]), model
        )
    )
    expected = model.scores(pa.array([short_text]))[0]
    assert scores[:5] == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, expected),
        (4, expected),
    ] and scores[-1] == (None, expected)
    assert scores[5][1] > quality.KEEP_THRESHOLD > scores[6][1]
    assert quality.score_quality(corpus(spark, []), model).isEmpty()


def test_model_without_labels_keeps_all_texts(spark):
    docs = corpus(spark, [(1, "any text")])
    untrained_model = quality.train_quality_model(docs, table(spark, [], LABELS))
    assert rows(quality.score_quality(docs, untrained_model)) == [(1, 0.5)]


def test_training_sample_is_capped_and_excludes_held_out_labels(spark):
    labels_df = labels.training_labels(
        table(spark, [(doc_id, 1) for doc_id in range(40)], "doc_id long, good int"),
        "good",
    )
    train_ids = [doc_id for doc_id in range(40) if zlib.crc32(str(doc_id).encode()) % 5]
    assert values(labels_df, "doc_id") == train_ids
    duplicate_ids_df = corpus(
        spark,
        [
            (doc_id, f"{doc_id} {version}")
            for doc_id in train_ids
            for version in range(5)
        ],
    )
    assert (
        labels.labelled_sample(duplicate_ids_df, labels_df, max_documents=7).count()
        == 7
    )

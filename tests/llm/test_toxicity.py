"""Toxicity model tests. The insults are synthetic, and most are invented words."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import TextGenerator, corpus, table
from tests.support import rows
from wardlake.llm import toxicity, toxicity_features

LABELS = "doc_id long, label int"
SLURS = ["grobnik", "snarfle", "dolt", "blighter"]


def make_toxic_text(generator: TextGenerator, slur: str | None = None) -> str:
    first, second = (slur or generator.random.choice(SLURS) for _ in range(2))
    return f"{generator.prose(generator.random.randrange(9))} {first} {generator.prose(2)} {second}."


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator()
    texts = [
        (
            generator.prose(generator.random.randrange(11))
            if doc_id % 4
            else make_toxic_text(generator)
        )
        for doc_id in range(600)
    ]
    near_duplicates = [
        f"{generator.word()} the lighthouse keeper is a dolt and a grobnik"
        for _ in range(60)
    ]
    labels = [
        (doc_id, int(doc_id % 4 == 0 or doc_id >= 600)) for doc_id in range(660)
    ] + [(1, None), (None, 1)]
    return toxicity.train_toxicity_model(
        corpus(spark, enumerate(texts + near_duplicates)), table(spark, labels, LABELS)
    )


def extract_features(text: str, model) -> dict[str, float]:
    matrix = toxicity_features.extract_toxicity_features(
        pa.array(["you", text, "you"]), model.lexicon
    )
    return dict(zip(toxicity_features.FEATURE_NAMES, matrix[1]))


def test_normalizes_obfuscated_words_without_flagging_punctuation_or_numbers():
    words, obfuscated = toxicity_features.extract_normalized_words(
        pa.array(["“1D10T”, $tup!d f**l! 2024 cash$$$ ÉTÉ", None])
    )
    assert words.spellings().cast(pa.large_string()).to_pylist() == [
        "idiot",
        "stupid",
        "f**l",
        "cash",
        "été",
    ]
    assert obfuscated.tolist() == [True, True, True, False, False]


def test_features_match_hand_computed_values(model):
    features = extract_features("YOU are a gr0bnik! a b c d e f dolt", model)
    assert (features["strong_terms"], features["strong_density"]) == (2, 2 / 11)
    assert (
        features["terms_near_second_person"],
        features["second_person_density"],
    ) == (1, 1 / 11)
    assert (features["obfuscated_terms"], features["obfuscation_rate"]) == (1, 1 / 11)
    assert (features["capital_rate"], features["exclamation_rate"]) == (3 / 36, 1 / 36)
    assert not any(extract_features("", model).values())


def test_lexicon_excludes_benign_words_from_near_duplicate_toxic_texts(model):
    assert extract_features("lighthouse keeper", model)["strongest_term"] == 0


def test_unseen_documents_get_calibrated_scores(spark, model):
    generator = TextGenerator()
    generator.random.seed(1)
    slurs = [None, "GR0BN1K", "snarflers", "moron"] * 25
    texts = [
        *(make_toxic_text(generator, slur) for slur in slurs),
        *(generator.prose(6) for _ in range(300)),
    ]
    scores = np.array(
        [
            score
            for _, score in rows(
                toxicity.score_toxicity(corpus(spark, enumerate(texts)), model)
            )
        ]
    )
    assert (scores[:100] >= 0.5).mean() >= 0.97 and (scores[100:] >= 0.5).mean() <= 0.01
    assert (
        scores.mean() == pytest.approx(0.25, abs=0.03)
        and 0 <= scores.min() <= scores.max() <= 1
    )


def test_scores_nulls_duplicates_and_long_text_with_toxic_suffix(spark, model):
    long_text = TextGenerator().prose(5000)
    records = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + " dolt grobnik" * 400),
        (5, "dolt, dolt"),
        (5, "dolt, dolt"),
    ]
    scores = rows(
        toxicity.score_toxicity(corpus(spark, [*records, (None, "dolt, dolt")]), model)
    )
    assert [score >= 0.5 for _, score in scores] == [False] * 3 + [True] * 4
    assert scores[0][1] == scores[1][1] and scores[4][1] == scores[5][1] == scores[6][1]
    assert toxicity.score_toxicity(corpus(spark, []), model).isEmpty()


def test_model_trained_without_labels_scores_zero(spark):
    empty_model = toxicity.train_toxicity_model(
        corpus(spark, []), table(spark, [], LABELS)
    )
    assert rows(toxicity.score_toxicity(corpus(spark, [(1, "dolt")]), empty_model)) == [
        (1, 0.0)
    ]

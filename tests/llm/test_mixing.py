from collections import Counter

import numpy as np
import pytest

from tests.llm.support import table
from wardlake.llm.mixing import MixTarget, choose_exponent, mix_sources
from wardlake.session import create_small_dataframe

SCHEMA = "doc_id long, text string, source string"
TOTALS = np.array([90_000, 9_000, 1_000])


def compute_mix_metrics(spark, target: MixTarget) -> tuple[float, float, float]:
    exponent = choose_exponent(
        create_small_dataframe(
            spark, [(total,) for total in TOTALS.tolist()], "total long"
        ),
        target,
    )
    weights = TOTALS**exponent / (TOTALS**exponent).sum()
    return (
        exponent,
        -(weights @ np.log(weights)) / np.log(3),
        (weights * target.budget * TOTALS.sum() / TOTALS).max(),
    )


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs(spark):
    _, entropy, _ = compute_mix_metrics(spark, MixTarget(entropy=0.8, max_epochs=50))
    assert 0.8 <= entropy < 0.80001
    _, entropy, epochs = compute_mix_metrics(
        spark, MixTarget(entropy=0.8, max_epochs=4)
    )
    assert entropy < 0.8 and 3.9999 < epochs <= 4
    assert compute_mix_metrics(spark, MixTarget(entropy=0.1))[0] == 1
    with pytest.raises(ValueError, match="max_epochs"):
        MixTarget(budget=3, max_epochs=2)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_mix_meets_token_quotas_interleaves_sources_and_samples_documents_evenly(spark):
    sources = ["web"] * 1500 + ["books"] * 300 + [None] * 100
    records = [
        (doc_id, "word " * (1 + doc_id % 19), source)
        for doc_id, source in enumerate(sources)
    ]
    target = MixTarget(budget=0.9, entropy=0.9, max_epochs=3.5)
    mixed_rows = mix_sources(
        table(spark, records, SCHEMA), target, block_tokens=100
    ).collect()
    budget = 0.9 * sum(len(text.split()) for _, text, _ in records)

    weights = {row.source: row.source_weight for row in mixed_rows}
    assert len(weights) == 3 and sum(weights.values()) == pytest.approx(1)
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    sample_counts = Counter(row.doc_id for row in mixed_rows)
    for source, weight in weights.items():
        sampled = [
            (row.mix_position, len(row.text.split()))
            for row in mixed_rows
            if row.source == source
        ]
        assert -19 < sum(size for _, size in sampled) - round(weight * budget) <= 0
        assert sum(
            size for position, size in sampled if position < 0.5
        ) == pytest.approx(weight * budget / 2, abs=150)
        distinct_counts = {
            sample_counts[doc_id]
            for doc_id, _, doc_source in records
            if doc_source == source
        }
        assert max(distinct_counts) - min(distinct_counts) <= 1 and (
            min(distinct_counts) == 0
        ) == (source == "web")


def test_proportional_mix_preserves_edge_case_rows(spark):
    records = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, None, "x"),
        (3, "", None),
    ]
    records += [(4, "long " * 100_000, None)]
    docs = table(spark, [*records, (5, " ", "blank")], SCHEMA)
    mixed_rows = mix_sources(docs, MixTarget(entropy=0)).collect()
    assert Counter(row[:3] for row in mixed_rows) == Counter(records)
    assert {(row.epoch, row.exponent, row.draw, row["a.b"]) for row in mixed_rows} == {
        (0, 1.0, "extra", "extra")
    }


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, [], SCHEMA)).isEmpty()

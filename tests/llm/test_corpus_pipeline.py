"""Tests for the corpus pipeline. All documents, including the low-quality ones and duplicates, are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import TextGenerator, table
from tests.support import rows, values
from wardlake.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = list(range(150))
JUNK = list(range(150, 200))


def write_tables(spark, folder, documents, labels) -> str:
    table(spark, documents, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    table(spark, labels, "doc_id long, quality int").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    generator = TextGenerator()
    clean = [generator.prose(25) for _ in CLEAN]
    records = list(
        enumerate([*clean, *(" ### ".join(generator.words(90)) for _ in JUNK)])
    )
    records += [
        (0, clean[0]),
        (200, clean[1].replace(" ", "  ", 1)),
        (201, f"{clean[2]} The end."),
        (202, None),
    ]
    records += [(203, ""), (204, generator.prose(600)), (None, generator.prose(25))]
    sources = ["web", "web", "web", "books", None]
    documents = [
        (*record, None, sources[index % 5], None)
        for index, record in enumerate(records)
    ]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in CLEAN + JUNK]
    sf_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), documents, labels)

    results = {"input": (docs := spark.read.parquet(f"{sf_dir}/documents.parquet"))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, sf_dir))
    return results


def test_drops_only_low_quality_and_duplicate_documents(stages):
    assert values(stages["quality"], "doc_id") == [0, *CLEAN, 200, 201, 204, None]
    assert values(stages["exact_dedup"], "doc_id") == [
        0,
        *CLEAN[2:],
        200,
        201,
        204,
        None,
    ]
    assert values(stages["near_dedup"], "doc_id") == [0, *CLEAN[2:], 200, 204, None]


def test_stages_before_packing_preserve_schema_and_row_values(stages):
    input_rows = set(stages["input"].collect())
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert (
            stages[name].dtypes == stages["input"].dtypes
            and set(stages[name].collect()) <= input_rows
        )


def test_mixing_downsamples_largest_source_and_only_sampled_documents_are_packed(
    stages,
):
    before, after = (
        dict(rows(stages[name].groupBy("source").count()))
        for name in ("near_dedup", "mixing")
    )
    assert after["web"] < 0.85 * before["web"]
    assert after["books"] + after[None] > 0.85 * (before["books"] + before[None])
    assert values(stages["packing"].filter("start = 0"), "doc_id") == values(
        stages["mixing"], "doc_id"
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()

"""Validate query results on the sample tables against reference SQL or held-out labels."""

import duckdb
import pytest

from tests.support import assert_same_rows, rows
from wardlake.catalog import get_reference_sql
from wardlake.llm import queries
from wardlake.llm.corpus import read_table


@pytest.mark.parametrize(
    "name",
    ["exact_duplicate_documents", "near_duplicate_documents", "nearest_embeddings"],
)
def test_query_matches_reference_sql(spark, sample_tables, name):
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.read_parquet(f"{sample_tables}/{table}.parquet").create_view(table)
    expected = conn.sql(get_reference_sql(name))
    result_df = getattr(queries, name)(spark, sample_tables)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize(
    "query, label",
    [(queries.document_quality, "quality"), (queries.document_toxicity, "toxic")],
)
def test_classifier_meets_per_class_recall_on_held_out_documents(
    spark, large_tables, query, label
):
    scored_df = query(spark, large_tables).join(
        read_table(spark, large_tables, "labels"), "doc_id", "left"
    )
    predictions = rows(scored_df, "held_out", label, "predicted")
    assert len(predictions) == read_table(spark, large_tables, "documents").count()
    for true_class, min_recall in ((0, 0.98), (1, 0.9)):
        correct, incorrect = (
            predictions.count((True, true_class, predicted))
            for predicted in (true_class, 1 - true_class)
        )
        assert correct >= min_recall * (correct + incorrect) > 0

from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    rows,
    values,
    write_tables,
)
from wardlake.catalog import get_reference_sql
from wardlake.models import (
    factor_odds,
    length_of_stay,
    queries,
    readmission_risk,
    segments,
)
from wardlake.models.training import load_model
from wardlake.schema import ADMISSIONS, LAB_RESULTS, PATIENTS
from wardlake.sources.store import read_tables


def area_under_roc(scores) -> float:
    ranks = scores.probability.rank()
    is_positive = scores.readmitted
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize(
    "tables, least_area",
    [("sample_tables", 0.60), ("large_tables", 0.65), ("awkward_tables", 0)],
)
def test_readmission_risk_meets_minimum_auc_on_holdout_set(
    spark, request, store, tables, least_area
):
    input_dir = request.getfixturevalue(tables)
    scores_df = queries.readmission_risk_model(spark, input_dir, store.root)
    holdout_sql = f"""
        SELECT admission_id, admission_id IN (SELECT first_admission_id FROM ({get_reference_sql("stay_pairs")}))
        FROM admissions SEMI JOIN patients USING (patient_id)
        WHERE discharge_date >= admission_date AND discharge_date BETWEEN '2023-08-01' AND '2024-05-31'
    """
    assert_same_rows(
        rows(scores_df, "admission_id", "readmitted"),
        connect_duckdb(input_dir).sql(holdout_sql).fetchall(),
    )
    scores_pdf = scores_df.toPandas()
    assert scores_pdf.probability.between(0, 1).all()
    assert area_under_roc(scores_pdf) >= least_area
    model_version = store["readmission_risk_model_versions"].first()
    assert model_version.area_under_roc == pytest.approx(
        area_under_roc(scores_pdf), abs=0.002
    )


def test_risk_features_do_not_leak_post_discharge_data(spark):
    def build_features(admissions, labs):
        tables = [
            create_df(spark, ADMISSIONS, admissions),
            create_df(spark, PATIENTS, [{}]),
            create_df(spark, LAB_RESULTS, labs),
        ]
        return (
            readmission_risk.build_discharge_features(*tables)
            .where("admission_id = 1")
            .first()
            .asDict()
        )

    admission = {"admission_date": date(2023, 1, 1), "discharge_date": date(2023, 1, 5)}
    at_discharge = build_features([admission], [{"test_date": date(2023, 1, 5)}])
    with_future_data = build_features(
        [
            admission | {"readmission_flag": True, "days_to_readmission": 3},
            {"admission_date": date(2023, 1, 8)},
        ],
        [
            {"test_date": date(2023, 1, 5)},
            {"test_date": date(2023, 1, 6), "is_abnormal": True},
        ],
    )
    assert not at_discharge["readmitted"]
    assert with_future_data == at_discharge | {"readmitted": True}


@pytest.mark.parametrize(
    "tables, most_error",
    [("sample_tables", 0.9), ("large_tables", 0.9), ("awkward_tables", 2)],
)
def test_length_of_stay_mae_against_median_baseline_on_holdout_set(
    spark, request, store, tables, most_error
):
    input_dir = request.getfixturevalue(tables)
    predictions_df = queries.length_of_stay_model(spark, input_dir, store.root)
    conn = connect_duckdb(input_dir)
    conn.sql("""
        CREATE VIEW stays AS SELECT *, discharge_date - admission_date AS days
        FROM admissions SEMI JOIN patients USING (patient_id) WHERE coalesce(days, 0) >= 0
        """)
    holdout_rows = conn.sql(
        "SELECT admission_id, days FROM stays WHERE admission_date >= '2023-07-01'"
    ).fetchall()
    [(median,)] = conn.sql(
        "SELECT median(days) FROM stays WHERE discharge_date < '2023-07-01'"
    ).fetchall()
    assert_same_rows(rows(predictions_df, "admission_id", "actual_days"), holdout_rows)
    pdf = predictions_df.toPandas()
    assert np.isfinite(pdf.predicted_days).all() and (pdf.predicted_days >= 0).all()
    mae, baseline_mae = (
        (prediction - pdf.actual_days).abs().mean()
        for prediction in (pdf.predicted_days, median)
    )
    assert mae <= most_error * baseline_mae
    model_version = store["length_of_stay_model_versions"].first()
    assert (
        model_version.mean_absolute_error,
        model_version.baseline_error,
    ) == pytest.approx((mae, baseline_mae))


def test_saved_models_score_without_retraining(spark, awkward_tables, store):
    tables = read_tables(spark, awkward_tables, "admissions", "patients", "lab_results")
    scores_df = queries.readmission_risk_model(spark, awkward_tables, store.root)
    model = load_model(store.snapshot(), readmission_risk.MODEL_NAME)
    assert set(rows(scores_df)) < set(
        rows(
            readmission_risk.score(
                model, readmission_risk.build_discharge_features(*tables)
            )
        )
    )
    predictions_df = queries.length_of_stay_model(spark, awkward_tables, store.root)
    model = load_model(store.snapshot(), length_of_stay.MODEL_NAME)
    features_df = length_of_stay.build_admission_features(*tables[:2])
    assert set(rows(predictions_df)) < set(
        rows(length_of_stay.predict(model, features_df))
    )


def test_models_handle_insufficient_training_data(spark, tmp_path):
    model_queries = [
        queries.readmission_risk_model,
        queries.length_of_stay_model,
        queries.readmission_factor_odds,
    ]
    empty_dir = write_tables(tmp_path / "empty")
    assert all(
        query(spark, empty_dir).isEmpty()
        for query in [*model_queries, queries.patient_segments]
    )

    admissions = [
        {"admission_date": date(year, 1, 1), "discharge_date": date(year, 1, 3)}
        for year in (2022, 2023, 2024)
    ]
    uniform_dir = write_tables(
        tmp_path / "alike", admissions=admissions, patients=[{}], departments=[{}]
    )
    risk_df, length_of_stay_df, odds_df = (
        query(spark, uniform_dir) for query in model_queries
    )
    assert risk_df.isEmpty() and odds_df.isEmpty()
    assert_same_rows(rows(length_of_stay_df), [(3, 2, 2.0)], tolerance=1e-9)
    assert values(queries.patient_segments(spark, uniform_dir), "segment") == [1]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_odds_ratios_match_regression_on_unaggregated_admissions(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    admissions_pdf = connect_duckdb(input_dir).sql("""
        SELECT readmission_flag::INT AS label,
               (date_of_birth <= '1959-06-30')::INT AS age_65_plus,
               (admission_type = 'Emergency')::INT AS emergency,
               ((discharge_date - admission_date > 7) IS TRUE)::INT AS long_stay,
               (department_type = 'ICU')::INT AS icu,
               ((share >= 0.5) IS TRUE)::INT AS high_abnormal_labs
        FROM admissions JOIN patients USING (patient_id) JOIN departments USING (department_id)
        LEFT JOIN (SELECT admission_id, avg(is_abnormal::INT) AS share FROM lab_results GROUP BY 1) USING (admission_id)
        """).df()
    assembler = VectorAssembler(
        inputCols=list(factor_odds.FACTORS), outputCol="features"
    )
    regression = LogisticRegression(regParam=0.001, standardization=False, tol=1e-12)
    model = regression.fit(assembler.transform(spark.createDataFrame(admissions_pdf)))
    expected = [("intercept", len(admissions_pdf), np.exp(model.intercept))]
    expected += [
        (name, admissions_pdf[name].sum(), np.exp(coef))
        for name, coef in zip(factor_odds.FACTORS, model.coefficients)
    ]
    assert_same_rows(
        rows(queries.readmission_factor_odds(spark, input_dir)),
        expected,
        tolerance=1e-4,
    )


def test_odds_ratios_are_one_for_constant_factors_and_finite_under_perfect_separation(
    spark, tmp_path
):
    admissions = [{"admission_type": "Emergency", "readmission_flag": True}] * 3 + [
        {"admission_type": "Elective"}
    ] * 900
    input_dir = write_tables(
        tmp_path,
        admissions=admissions,
        patients=[{}],
        departments=[{"department_type": "ICU"}],
    )
    odds_ratios = dict(
        rows(queries.readmission_factor_odds(spark, input_dir), "term", "odds_ratio")
    )
    assert (odds_ratios["icu"], odds_ratios["long_stay"]) == pytest.approx(
        (1, 1), abs=1e-9
    )
    assert 10 < odds_ratios["emergency"] < 100


@pytest.mark.parametrize("tables", ["sample_tables", "large_tables", "awkward_tables"])
def test_segments_are_compact_stable_and_ordered_by_admissions(
    spark, request, store, tables
):
    segments_df = queries.patient_segments(
        spark, request.getfixturevalue(tables), store.root
    )
    pdf = segments_df.toPandas()
    features = np.log1p(pdf[list(segments.MEASURES)])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) + 1 == pdf.segment).mean() >= 0.98
    assert (
        sq_distances[np.arange(len(pdf)), pdf.segment - 1].sum()
        <= 0.45 * (features.to_numpy() ** 2).sum()
    )
    assert pdf.groupby("segment").total_admissions.mean().is_monotonic_decreasing
    saved_model = segments.SegmentModel.from_table(store[segments.SEGMENT_MODEL])
    assert rows(saved_model.assign(segments_df.drop("segment"))) == rows(segments_df)


def test_open_and_negative_length_stays_count_as_zero_days(spark):
    discharge_dates = [date(2020, 1, 8), None, date(2019, 1, 1), date(2020, 1, 1)]
    admissions_df = create_df(
        spark, ADMISSIONS, [{"discharge_date": day} for day in discharge_dates]
    )
    measures_df = segments.compute_patient_measures(
        admissions_df.withColumn("readmission_flag", col("admission_id") == 2)
    )
    assert rows(measures_df) == [(1, 4, 1, 1.75)]

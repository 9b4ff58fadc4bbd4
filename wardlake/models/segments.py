"""K-means patient segmentation on admission count, readmission count and mean length of stay."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    when,
)

from wardlake.functions.clinical import length_of_stay
from wardlake.scratch import materialize
from wardlake.session import run_concurrently, create_small_dataframe

MEASURES = ("total_admissions", "total_readmissions", "mean_days")
SEGMENT_MODEL = "segment_model"
RESTARTS = 4


def compute_patient_measures(admissions: DataFrame) -> DataFrame:
    """Aggregate `MEASURES` per patient ID. Open stays and stays with a negative length count as zero days."""
    return admissions.groupBy("patient_id").agg(
        count("*").alias("total_admissions"),
        count_if("readmission_flag").alias("total_readmissions"),
        (F.sum(greatest(length_of_stay(), lit(0))) / count("*")).alias("mean_days"),
    )


@dataclass(frozen=True)
class SegmentModel:
    """K-means model over measures standardised as `(ln(1 + measure) - mean) * scale`. Segment n has the n-th centre."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        return [
            (log1p(name) - mean) * scale
            for name, mean, scale in zip(MEASURES, self.means, self.scales)
        ]

    def assign(self, measures: DataFrame) -> DataFrame:
        """Assign each row of `compute_patient_measures` output to the `segment` with the nearest cluster centre."""
        if not self.centres:
            return measures.withColumn("segment", lit(None).cast("long"))
        features = self.point()
        distances = array(
            *[
                sum((x - c) ** 2 for x, c in zip(features, centre))
                for centre in self.centres
            ]
        )
        return measures.withColumn(
            "segment", array_position(distances, array_min(distances))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (segment, centre, self.means, self.scales)
            for segment, centre in enumerate(self.centres, start=1)
        ]
        return create_small_dataframe(
            spark,
            rows,
            "segment long, centre array<double>, means array<double>, scales array<double>",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "SegmentModel":
        rows = sorted(table.collect())
        return (
            cls(rows[0].means, rows[0].scales, [row.centre for row in rows])
            if rows
            else cls([], [], [])
        )


def _fit_scaler(points: DataFrame) -> SegmentModel | None:
    def compute_mean_and_scale(name: str) -> Column:
        value, weight = log1p(name), col("patients")
        mean = F.sum(value * weight) / F.sum(weight)
        variance = F.sum(value * value * weight) / F.sum(weight) - mean * mean
        has_variance = (F.min(name) < F.max(name)) & (variance > 0)
        return array(mean, when(has_variance, variance**-0.5).otherwise(0.0))

    means, scales = zip(
        *points.agg(*[compute_mean_and_scale(name) for name in MEASURES]).first()
    )
    return None if None in means else SegmentModel(list(means), list(scales), [])


def _fit_cluster_centres(vectors: DataFrame, k: int, seed: int) -> list[list[float]]:
    if len(first_rows := vectors.take(k + 1)) <= k:
        return sorted(row.features.toArray().tolist() for row in first_rows)
    estimators = [
        KMeans(k=k, weightCol="patients", seed=seed + i, maxIter=100, tol=1e-3)
        for i in range(RESTARTS)
    ]
    models = run_concurrently(
        vectors.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def fit(measures: DataFrame, num_segments: int = 4, seed: int = 0) -> SegmentModel:
    """Return the best of several k-means restarts, with segments numbered by descending mean stays per patient.

    Most patients have the same measures as many others, so training uses distinct points weighted by patient count.
    """
    points = materialize(measures.groupBy(*MEASURES).agg(count("*").alias("patients")))
    model = _fit_scaler(points)
    if model is None:
        return SegmentModel([], [], [])
    vectors = points.select(
        array_to_vector(array(*model.point())).alias("features"), "patients"
    )
    model = replace(model, centres=_fit_cluster_centres(vectors, num_segments, seed))
    mean_stays = F.sum(col("total_admissions") * col("patients")) / F.sum("patients")
    ranking = sorted(
        model.assign(points).groupBy("segment").agg(mean_stays).collect(),
        key=lambda row: -row[1],
    )
    return replace(model, centres=[model.centres[row.segment - 1] for row in ranking])

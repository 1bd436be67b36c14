"""Client segmentation by recency, frequency and monetary value (RFM)."""

from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.clock import to_calendar_date
from hailstone.plans.rides import COMPLETED_STAGES, rides
from hailstone.sources.scratch import Scratch, materialize, new_scratch_path
from hailstone.sources.stored import CommitLog
from hailstone.sources.tables import Source, load_tables

FEATURE_COLUMNS = ["rides", "spend", "idle_days"]

# K-means converges when no centroid moves by more than ``tol`` standard deviations. Reaching
# ``maxIter`` first is an error.
CONVERGENCE_PARAMS = {"tol": 0.01, "maxIter": 1000}


@dataclass(frozen=True)
class SegmentModel:
    """Standardization parameters for the log-transformed features, and each segment's centroid."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, clients: DataFrame, segments: int, seed: int) -> Self:
        """Fit k-means on rows with the columns in ``FEATURE_COLUMNS``."""
        log_features = [_log_transform(name) for name in FEATURE_COLUMNS]
        scales = [
            F.when(F.min(x) < F.max(x), 1 / F.stddev_pop(x)).otherwise(0.0)
            for x in log_features
        ]
        means = [F.zeroifnull(F.avg(x)) for x in log_features]
        origin = [0.0] * len(FEATURE_COLUMNS)
        model = cls(*clients.agg(F.array(*means), F.array(*scales)).first(), [origin])
        if not any(model.scales):
            return model
        with Scratch(clients.sparkSession) as scratch:
            points = scratch.keep(
                clients.groupBy(model._point().alias("point")).count()
            )
            kmeans = KMeans(
                k=segments, weightCol="count", seed=seed, **CONVERGENCE_PARAMS
            )
            kmeans_model = kmeans.fit(
                points.withColumn("features", array_to_vector("point"))
            )
            if kmeans_model.summary.numIter >= kmeans.getMaxIter():
                raise ArithmeticError(
                    f"k-means has not settled in {kmeans.getMaxIter()} steps"
                )
            centroids = sorted(
                centroid.tolist() for centroid in kmeans_model.clusterCenters()
            )
            return replace(
                model, centres=_reseed_empty_clusters(points, centroids, segments)
            )

    def predict(self, clients: DataFrame) -> DataFrame:
        """Add the nearest centroid's ``segment`` to rows with the columns in ``FEATURE_COLUMNS``."""
        scaled = clients.withColumn("point", self._point())
        return scaled.select(
            *clients.columns,
            _nearest_centroid(self.centres)["segment"].alias("segment"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest version at ``path``."""
        CommitLog(spark, path).commit(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version from ``path``."""
        return cls(**CommitLog(spark, path).latest())

    def _point(self) -> Column:
        scaling = zip(FEATURE_COLUMNS, self.means, self.scales, strict=True)
        return F.array(
            *[(_log_transform(name) - mean) * scale for name, mean, scale in scaling]
        )


def client_segments(
    spark: SparkSession,
    source: Source,
    *,
    segments: int = 5,
    seed: int = 1,
    model_dir: str | None = None,
) -> DataFrame:
    """Cluster clients with a completed ride into ``segments`` by rides, spend and idle days.

    Idle days are counted from a client's last ride to the latest ride of any client. The
    :class:`SegmentModel` is saved to ``model_dir``.
    """
    totals = materialize(
        rides(
            load_tables(spark, source),
            "client_id",
            "requested_at",
            "amount",
            having=COMPLETED_STAGES,
        )
        .groupBy("client_id")
        .agg(
            F.count("*").alias("rides"),
            F.zeroifnull(F.sum("amount")).alias("spend"),
            to_calendar_date(F.max("requested_at")).alias("last_ride"),
        ),
        "client-totals",
    )
    latest_date = F.lit(totals.agg(F.max("last_ride")).first()[0])
    clients = totals.withColumn("idle_days", F.datediff(latest_date, "last_ride")).drop(
        "last_ride"
    )
    model = SegmentModel.fit(clients, segments, seed)
    model.save(spark, model_dir or new_scratch_path(spark, "segment-model"))
    return model.predict(clients)


def _log_transform(column: str) -> Column:
    return F.log1p(F.greatest(F.col(column).cast("double"), F.lit(0.0)))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the squared ``distance`` from ``point`` to the nearest centroid, and its ``segment``."""

    def distance_struct(segment: int) -> Column:
        squared_diffs = [
            f"pow(point[{axis}] - {coord!r}D, 2)"
            for axis, coord in enumerate(centroids[segment])
        ]
        return F.expr(
            f"struct({' + '.join(squared_diffs)} AS distance, {segment} AS segment)"
        )

    return F.array_min(F.array(*map(distance_struct, range(len(centroids)))))


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[list[float]], segments: int
) -> list[list[float]]:
    """Reseed empty clusters with the points farthest from their nearest centroid."""
    while True:
        nonempty_clusters = (
            points.select("point", _nearest_centroid(centroids).alias("nearest"))
            .groupBy("nearest.segment")
            .agg(F.max(F.struct("nearest.distance", "point")).alias("farthest"))
            .collect()
        )
        centroids = sorted(centroids[row.segment] for row in nonempty_clusters)
        distance, point = max(row.farthest for row in nonempty_clusters)
        if len(centroids) == segments or distance == 0:
            return centroids
        centroids.append(point)

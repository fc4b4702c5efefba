"""Segmentation and regression: MLlib k-means, least squares, held-out scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.scalar import fixed2_text
from tillstar.session import stored

# scikit-learn's default iteration budget, used instead of Spark's 20.
KMEANS_MAX_ITER = 300


def kmeans_segments(
    df: DataFrame,
    features: Sequence[str],
    k: int = 3,
    seed: int = 42,
    id_col: str = "sales_id",
    max_iter: int = KMEANS_MAX_ITER,
    carry: Sequence[str] = (),
) -> DataFrame:
    """(id, carried columns..., cluster, centroid_<feature>...) for unscaled features as doubles.

    Clusters are renumbered by ascending centroid, feature by feature, and each
    centroid is the mean of the rows assigned to it. Equal rows are one weighted
    point while the centroids are sought, so a round costs no more for many rows.
    """
    names = [f"_f{i}" for i in range(len(features))]
    rows = df.select(id_col, *carry, *[F.col(f).cast("double").alias(n) for f, n in zip(features, names)])
    points = stored(rows.groupBy(*names).agg(F.count(F.lit(1)).cast("double").alias("_rows")), "points")
    distinct = points.limit(k).count()
    if distinct < k:
        raise ValueError(f"k-means needs at least {k} distinct points, found {distinct}")
    vec = VectorAssembler(inputCols=names, outputCol="_features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_features", weightCol="_rows").fit(vec)

    away = F.array(*[
        sum((F.col(n) - float(x)) * (F.col(n) - float(x)) for n, x in zip(names, centre)) for centre in model.clusterCenters()
    ])
    nearest = (F.array_position(away, F.array_min(away)) - 1).cast("int")
    total = F.sum("_rows")
    means = points.groupBy(nearest.alias("_raw")).agg(*[(F.sum(F.col(n) * F.col("_rows")) / total).alias(n) for n in names]).collect()
    if len(means) < k:
        raise ValueError("k-means left a cluster empty")
    ordered = sorted(means, key=lambda r: tuple(r[n] for n in names))
    number = {r["_raw"]: i for i, r in enumerate(ordered)}
    cluster = F.get(F.lit([number[raw] for raw in range(k)]), nearest)
    centres = [F.get(F.lit([float(r[n]) for r in ordered]), F.col("cluster")).alias(f"centroid_{f}") for f, n in zip(features, names)]
    return rows.withColumn("cluster", cluster.cast("int")).select(id_col, *carry, "cluster", *centres)


def fit_linear(train: DataFrame, x: str, y: str) -> tuple[float, float, int]:
    """Ordinary least squares y = slope*x + intercept; constant x gives slope 0."""
    row = train.agg(
        F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias("slope"),
        F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")).alias("intercept"),
        F.avg(F.col(y).cast("double")).alias("mean_y"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    n = int(row["n"])
    if n < 2:
        raise ValueError(f"linear fit needs at least two training rows, got {n}")
    if row["slope"] is None:
        return 0.0, float(row["mean_y"]), n
    return float(row["slope"]), float(row["intercept"]), n


def predict_linear(test: DataFrame, x: str, slope: float, intercept: float) -> DataFrame:
    return test.withColumn("predicted", F.lit(slope) * F.col(x).cast("double") + F.lit(intercept))


def regression_scores(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: rows, MAE, MSE and held-out R² (1 - SSE/SST around the test mean).

    R² is null under two rows; with a constant actual it is 1 when every
    prediction is exact, else 0.
    """
    a = F.col(actual).cast("double")
    p = F.col(predicted).cast("double")
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(a - p)).alias("mae"),
        F.avg((a - p) * (a - p)).alias("mse"),
        F.sum((a - p) * (a - p)).alias("sse"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("sst"),
    )
    r2 = (
        F.when(F.col("rows") < 2, F.lit(None).cast("double"))
        .when(F.col("sst") == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("sse") / F.col("sst"))
    )
    return stats.withColumn("r2", r2).drop("sse", "sst")


def formula_text(slope, intercept, r2) -> F.Column:
    """'y = {slope}x + {intercept} (R² = {r2})' with two decimals each."""
    return F.concat(
        F.lit("y = "), fixed2_text(slope), F.lit("x + "), fixed2_text(intercept),
        F.lit(" (R² = "), fixed2_text(r2), F.lit(")"),
    )
